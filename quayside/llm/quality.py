"""Quality scores of documents from an additive model over plain measures of their text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm import words
from quayside.llm.frames import column, packed, unpacked
from quayside.llm.gam import AdditiveModel
from quayside.sources.tables import read_table

#: Labelled rows that the model is fitted on at most, the first by a hash of their id.
FIT_ROWS = 20_000
#: How many times as many labels are looked up as the model takes, in case some have no document.
SPARE = 1.5
#: Kinds of bytes whose shares are measured.
BYTE_KINDS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-?",
    b"!",
    b"#$%&*@^~+=_",
    b"|<>[]{}/\\`",
    b"\n",
    bytes(range(128, 256)),
]


def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of measures per text, all of the whole text."""
    size = np.diff(offsets)
    kinds = np.zeros(256, np.uint8)
    for i, kind in enumerate(BYTE_KINDS):
        kinds[list(kind)] = i + 1
    kind = kinds[data]
    shares = [words.sums_by_text(kind == i + 1, offsets) / np.maximum(size, 1) for i in range(len(BYTE_KINDS))]
    starts, ends, firsts = words.word_spans(data, offsets)
    n = np.diff(firsts)
    some = np.maximum(n, 1)
    length = ends - starts
    hashes = words.span_hashes(words.prefix_hashes(data), starts, ends)
    text = np.repeat(np.arange(len(n)), n)
    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])]
    order = np.lexsort((hashes, text))
    new = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])][: len(order)]
    distinct = words.sums_by_text(new, firsts)
    plain_end = kind[ends - 1] == 0 if len(ends) else np.zeros(0, bool)
    each = [words.sums_by_text(v, firsts) / some for v in (length, length <= 3, length >= 15, again, plain_end)]
    return np.column_stack([np.log1p(size), np.log1p(n), *shares, *each, distinct / some]).astype(np.float32)


def text_measures(batch: pa.Array) -> np.ndarray:
    rows = [measure(*chunk) for chunk in words.byte_chunks(batch)]
    return np.concatenate(rows) if rows else np.zeros((0, 1), np.float32)


@F.arrow_udf(T.ArrayType(T.FloatType()))
def measures_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        rows = text_measures(batch)
        yield pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def held_out(row_id: Column) -> Column:
    """A third of all ids, whose labels are never learnt from."""
    return F.crc32(row_id.cast("string").cast("binary")) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, fit_rows: int) -> AdditiveModel:
    """The model of ``labels`` (id, quality), learnt outside the held-out third from at most
    ``fit_rows`` rows. Labels other than 0 and 1 and rows with a null id are not learnt from."""
    row_id = column(id_col)
    measured = docs.where(~held_out(row_id)).select(row_id.alias("row_id"), measures_of(column(text_col)).alias("measures"))
    known = labels.where("quality IN (0, 1)").groupBy(column(id_col).alias("row_id")).agg(F.max("quality").alias("quality"))
    known = known.where(~held_out(F.col("row_id")))
    # The first rows by hash lie under a share of all hashes. Cutting there with room to spare keeps
    # every task from sending as many rows as the model takes in all.
    share = SPARE * fit_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.xxhash64("row_id") < int((share - 0.5) * 2**64))
    learnt = measured.join(known, "row_id").orderBy(F.xxhash64("row_id"), "row_id", "measures").limit(fit_rows).toPandas()
    model = AdditiveModel()
    if len(learnt):
        model.fit(np.array([list(m) for m in learnt["measures"]], np.float32), learnt["quality"].to_numpy(float))
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", fit_rows: int = FIT_ROWS
) -> DataFrame:
    """The rows of ``docs`` with ``held_out`` and ``score``, the chance that the text's quality is 1.

    Only measures of the whole text enter a score, see ``fit_quality`` for what is learnt. Null
    texts score like empty ones; without labels every score is a half. Input columns of the two
    names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, id_col, text_col, fit_rows))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.value.scores(text_measures(batch)), pa.float64())

    rows = packed(docs, held_out=F.coalesce(held_out(column(id_col)), F.lit(False)), score=score(column(text_col)))
    return rows.select(*unpacked(rows, docs.columns, "held_out", "score"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, and the decision at one half."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
