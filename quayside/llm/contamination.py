"""Finding benchmark items in documents, small edits included, by pigeonhole edit matching.

An item that stands in a text with at most k edits, cut into k + 1 pieces, has at least one piece
there unchanged. So one pass over a text looks for all pieces at once; around each piece
found, the edit distance of the whole item decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import column, packed, unpacked
from quayside.sources.tables import read_table

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 20
#: Bytes of benchmark text that are broadcast at once; a larger benchmark takes several rounds.
BLOCK_BYTES = 32 << 20

HIT_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("edits", pa.int32())]))
HIT_SCHEMA = "array<struct<item_id: bigint, start: bigint, edits: int>>"


def normal(text: str) -> str:
    """Lower case, with one space for each run of anything but letters and digits."""
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def cut(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length, each with its place in the item."""
    ends = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(ends, ends[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into some part of ``text``, and where that part ends
    (Myers' bit-parallel columns, one machine of item length)."""
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best = (edits, 0)
    for end, char in enumerate(text, 1):
        same = masks.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(diagonal | up) & full, up & diagonal
        edits += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(diagonal | more) & full, more & diagonal
        if edits < best[0]:
            best = (edits, end)
    return best


class Matcher:
    """``items``: (item_id, normalised text). Items too short for an edit are sought with the spaces
    around them, so that they never match inside a longer word."""

    def __init__(self, items: list[tuple[int, str]]):
        budgets = [len(text) // CHARS_PER_EDIT for _, text in items]
        self.items = [(i, text if edits else f" {text} ", edits) for (i, text), edits in zip(items, budgets)]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, edits) in enumerate(self.items):
            for at, piece in cut(text, edits):
                pieces.setdefault(piece, []).append((n, at))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def hits(self, text: str) -> list[dict]:
        """Each item once per text, at its best place; a place is one in the normalised text."""
        text = f" {normal(text)} "
        tried: set[tuple[int, int]] = set()
        found: dict[int, tuple[int, int]] = {}
        for last, (size, places) in self.pieces.iter(text):
            for n, at in places:
                item_id, item, edits = self.items[n]
                begin = max(0, last + 1 - size - at - edits)
                # Pieces of one occurrence lead to the same stretch or its neighbour: each is compared
                # once, and is long enough for an occurrence from any begin that leads to it.
                begin -= begin % (2 * edits + 1)
                if (n, begin) in tried or found.get(n, (1, 0))[0] == 0:
                    continue
                stop = begin + len(item) + 5 * edits
                tried.add((n, begin))
                least, end = best_match(item, text[begin:stop])
                if least <= edits and least < found.get(n, (edits + 1, 0))[0]:
                    found[n] = (least, max(0, begin + end - len(item) - bool(edits)))
        return [{"item_id": self.items[n][0], "start": start, "edits": edits} for n, (edits, start) in sorted(found.items())]


def searching(items: Broadcast) -> Callable[[Column], Column]:
    """The matches of broadcast items in a column of texts."""

    @F.arrow_udf(HIT_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(items.value)
        for batch in batches:
            yield pa.array([matcher.hits(t.as_py() or "") if matcher.items else [] for t in batch], HIT_TYPE)

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``leaks``: the items of ``benchmark`` (item_id, text) that the text
    holds with at most one edit per 20 characters, each with its place and number of edits.

    Case, punctuation and white space do not count. Items of under 20 characters match whole words
    only. Items without letters and digits are never
    found; null texts hold nothing. An input column called leaks is replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    leaks = F.array().cast(HIT_SCHEMA)
    for block in range(blocks):
        part = benchmark.where((F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block) & F.col("text").isNotNull())
        items = [(r["item_id"], normal(r["text"])) for r in part.select("item_id", "text").distinct().collect()]
        shared = docs.sparkSession.sparkContext.broadcast([i for i in items if i[1]])
        leaks = F.concat(leaks, searching(shared)(column(text_col)))
    rows = packed(docs, leaks=leaks)
    return rows.select(*unpacked(rows, docs.columns, "leaks"))


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.start", "leak.edits")
