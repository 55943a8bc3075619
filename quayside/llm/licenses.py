"""Licence scan: canonical digests of whole texts and whole lines, looked up among known ones.

A text is brought to a canonical form: lower case, no copyright lines, one spelling for words
with several, runs of anything but letters and digits as one space. Its SHA-256 digest then
joins the digests of known licence texts, so a licence is found however it is wrapped,
punctuated or signed.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import column, packed, unpacked
from quayside.sources.tables import read_table

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Last line of the terms of several licences; advice on their use follows.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def license_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of the licences in license_texts/, also with a usual title and
    without what follows the terms. A file name is the identifier, and after ``_`` the variant."""
    texts = []
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        license_id, text = file.name.removesuffix(".txt").split("_")[0], file.read_text(encoding="utf-8")
        texts.append((license_id, text))
        if license_id.startswith("BSD-"):
            texts.append((license_id, f"BSD {license_id[4:]} License\n\n{text}"))
        terms, end, _ = text.partition(END_OF_TERMS)
        if end:
            texts += [(license_id, terms), (license_id, terms + end)]
    return texts


#: Well-known licence texts and one-line notices, by SPDX identifier.
KNOWN_LICENSES = [
    ("MIT", "MIT License\n\n" + _MIT),
    ("MIT", _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "ISC License\n\n" + _ISC),
    ("ISC", _ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    *license_texts(),
]

#: Spellings of one word, brought to the last form: pattern, replacement. A phrase that some copies
#: of a licence have and others lack is left out.
SPELLINGS = [
    (r"\blicenc", "licens"),
    (r"\bsub[ -]licens", "sublicens"),
    (r"\bnon-infring", "noninfring"),
    (r"\bmerchantibil", "merchantabil"),
    (r"\ball rights\s+reserved\b", ""),
]
#: What follows "copyright" and "(c)" within the terms of a licence, where a line may begin with them.
_TERMS = (
    r"and|also|are|disclaimers?|doctrines|holders?|if|interests?|laws?|licen[cs]es?|like|lines?|notices?|of|on|or|owners?|ownership"
    r"|patent|permission|resulting|statements?|the (?:software|library)|those|treaty"
)
_ITEMS = r"representations|the licen[cs]es|under patent|you must"
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b(?![^\p{L}\p{N}\n]+(?:" + _TERMS + r")\b)"
    r"|\(c\)(?![^\p{L}\p{N}\n]+(?:" + _ITEMS + r")\b)|©)[^\n]*$"
)


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line of a text; null counts as empty."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    for pattern, spelling in SPELLINGS:
        plain = F.regexp_replace(plain, pattern, spelling)
    return F.split(F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " "), r" ?\n ?")


def joined(lines: Column) -> Column:
    """The canonical form of the whole text, from that of its lines."""
    return F.trim(F.array_join(F.filter(lines, lambda line: line != ""), " "))


def digest(canonical: Column) -> Column:
    return F.when(canonical != "", F.sha2(canonical, 256))


def known_digests(licenses: DataFrame) -> DataFrame:
    """(digest, license_id) of known texts (license_id, text); of equal texts the first id."""
    whole = licenses.select("license_id", digest(joined(canonical_lines(F.col("text")))).alias("digest"))
    return whole.where("digest IS NOT NULL").groupBy("digest").agg(F.min("license_id").alias("license_id"))


def scan_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``text_digest`` (canonical SHA-256; null for a text without
    letters or digits), ``license_id`` of the known licence that the whole text is, and
    ``notice_ids``: the sorted licences that one of its lines is in full (empty if none).

    Rows that share an id share the notices of all of them. Rows with a null id get none from
    their lines. Input columns of the three names are replaced.
    """
    known = known_digests(licenses)
    lines = canonical_lines(column(text_col))
    rows = packed(docs, row_id=column(id_col), text_digest=digest(joined(lines)))
    each = docs.select(column(id_col).alias("row_id"), F.explode(F.array_distinct(lines)).alias("line"))
    hits = each.withColumn("digest", digest(F.trim("line"))).drop("line").join(known, "digest")
    notices = hits.groupBy("row_id").agg(F.sort_array(F.collect_set("license_id")).alias("found"))
    scanned = (
        rows.join(known.withColumnRenamed("digest", "text_digest"), "text_digest", "left")
        .join(notices, "row_id", "left")
        .withColumn("notice_ids", F.coalesce("found", F.array().cast("array<string>")))
    )
    return scanned.select(*unpacked(scanned, docs.columns, "text_digest", "license_id", "notice_ids"))


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are, or state in a line of their own, a known licence."""
    docs = read_table(spark, tables_dir, "documents")
    licenses = spark.createDataFrame(KNOWN_LICENSES, "license_id string, text string")
    return scan_licenses(docs.select("doc_id", "text"), licenses).select(
        "doc_id", "text_digest", "license_id", "notice_ids", (F.size("notice_ids") > 0).alias("has_notice")
    )
