"""Removing repeated passages: every byte string of 100 bytes that stood earlier in the corpus.

Each 100-byte string has a key, the least hash of the 32-byte strings inside it, so equal strings
share a key and neighbours mostly do: the starts of a text fall into runs of one key. Runs whose
key occurs once hold nothing that repeats. Of the others, runs of equal bytes count as one with its
first place, told by a hash, so that copies move no text. Only where a key has several texts, or one
that repeats in itself, are the texts gathered, and a suffix array of each shard brings equal strings
together. The first of each stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm import words
from quayside.llm.frames import stored
from quayside.llm.suffixes import permuted_prefixes, suffix_array
from quayside.sources.tables import read_table

REPEAT_BYTES, GRAM_BYTES = 100, 32
#: Different texts of one key that still go to one suffix array; those of other keys are settled
#: string by string, in an aggregation that spreads them.
KEY_TEXTS = 5000
SHARD_BYTES = 1 << 20

RUNS = T.ArrayType(
    T.StructType().add("key", "long").add("at", "long").add("n", "long").add("again", "boolean").add("hash", "long")
)
RUN_FIELDS = [("key", pa.int64()), ("at", pa.int64()), ("n", pa.int64()), ("again", pa.bool_()), ("hash", pa.int64())]


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


def key_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(key, start, length, whether a string recurs in the run, hash of its bytes, text) of the runs
    of 100-byte strings with one key; starts are places in ``data``."""
    none = tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, bool, np.uint64, np.int64))
    if len(data) < REPEAT_BYTES:
        return none
    sums = words.prefix_hashes(data)
    grams = (sums[GRAM_BYTES:] - sums[:-GRAM_BYTES]) * words.powers(len(sums), inverse=True)[: len(sums) - GRAM_BYTES]
    grams = words.mix(grams)
    width = REPEAT_BYTES - GRAM_BYTES + 1
    keys = window_least(grams, width)
    places = np.arange(len(keys))
    text = np.searchsorted(offsets, places, side="right") - 1
    whole = places + REPEAT_BYTES <= offsets[text + 1]
    begins = whole & np.r_[True, (keys[1:] != keys[:-1]) | ~whole[:-1] | (text[1:] != text[:-1])]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return none
    stops = np.flatnonzero(whole & np.r_[begins[1:] | ~whole[1:], True]) + 1
    # Places of the key's string: where it is the least of some window around it. Only a run with
    # two of them can hold a 100-byte string twice.
    highest = ~window_least(~np.r_[np.zeros(width - 1, np.uint64), keys, np.zeros(width - 1, np.uint64)], width)
    at = np.flatnonzero(grams == highest[: len(grams)])
    near = np.flatnonzero((grams[at[1:]] == grams[at[:-1]]) & (at[1:] - at[:-1] <= width))
    run = np.searchsorted(starts, at[near], side="right") - 1
    suspects = np.unique(np.clip(np.r_[run, run + 1], 0, len(starts) - 1))
    again = np.zeros(len(starts), bool)
    again[suspects] = recurring(sums, starts[suspects], (stops - starts)[suspects])
    hashes = words.span_hashes(sums, starts, stops + REPEAT_BYTES - 1)
    return keys[starts], starts, stops - starts, again, hashes, text[starts]


def recurring(sums: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each run of ``sizes`` 100-byte strings holds one of them twice."""
    run = np.repeat(np.arange(len(starts)), sizes)
    string = np.arange(len(run)) + np.repeat(starts - np.r_[0, np.cumsum(sizes)][:-1], sizes)
    hashes = words.span_hashes(sums, string, string + REPEAT_BYTES)
    order = np.lexsort((hashes, run))
    same = (hashes[order][1:] == hashes[order][:-1]) & (run[order][1:] == run[order][:-1])
    return np.bincount(run[order][1:][same], minlength=len(starts)) > 0


@F.arrow_udf(RUNS)
def runs_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        counts, parts = [np.zeros(0, np.int64)], []
        for data, offsets in words.byte_chunks(batch):
            key, start, n, again, hashes, text = key_runs(data, offsets)
            counts.append(np.bincount(text, minlength=len(offsets) - 1))
            parts.append((key.view(np.int64), start - offsets[text], n, again, hashes.view(np.int64)))
        columns = [pa.array(np.concatenate(p)) for p in zip(*parts)] or [pa.array([], t) for _, t in RUN_FIELDS]
        ends = np.cumsum(np.r_[0, np.concatenate(counts)]).astype(np.int32)
        yield pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, [name for name, _ in RUN_FIELDS]))


def first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 100-byte strings that stand nowhere earlier, as runs (doc_id, at, n). Rows (key, piece,
    doc_id, at) come sorted by key; shards of whole keys are worked on one at a time."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        keys = rest["key"].to_numpy()
        if not len(keys):
            continue
        firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        size = np.cumsum(np.r_[0, pc.binary_length(rest["piece"]).to_numpy()])[firsts]
        begin = 0
        for i in range(1, len(firsts)):
            if size[i] - size[begin] >= SHARD_BYTES:
                yield shard_firsts(rest.slice(firsts[begin], firsts[i] - firsts[begin]))
                begin = i
        rest = rest.slice(firsts[begin])
    if rest is not None and len(rest):
        yield shard_firsts(rest)


def shard_firsts(table: pa.Table) -> pa.RecordBatch:
    pieces = table["piece"].to_pylist()
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    offsets = np.r_[0, np.cumsum(sizes)]
    doc_id, at = table["doc_id"].to_numpy(), table["at"].to_numpy()
    order = suffix_array(data)
    group = np.cumsum(permuted_prefixes(data, order)[order] < REPEAT_BYTES)
    piece = np.searchsorted(offsets, order, side="right") - 1
    whole = order + REPEAT_BYTES <= offsets[piece + 1]
    order, group, piece = order[whole], group[whole], piece[whole]
    doc, place = doc_id[piece], at[piece] + order - offsets[piece]
    ranked = np.lexsort((place, doc, group))
    first = ranked[np.r_[True, group[ranked][1:] != group[ranked][:-1]][: len(ranked)]]
    doc, place = doc[first], place[first]
    ranked = np.lexsort((place, doc))
    doc, place = doc[ranked], place[ranked]
    begins = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)][: len(doc)])
    columns = doc[begins], place[begins], np.diff(np.r_[begins, len(doc)])
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "at", "n"])


@F.arrow_udf(T.ArrayType(T.StructType().add("one", "long").add("two", "long")))
def string_hashes(pieces: pa.Array) -> pa.Array:
    """128-bit hashes of all 100-byte strings of each piece."""
    lists = []
    for piece in pieces:
        data = np.frombuffer(piece.as_py(), np.uint8)
        starts = np.arange(len(data) - REPEAT_BYTES + 1)
        one, two = (words.span_hashes(words.prefix_hashes(d), starts, starts + REPEAT_BYTES) for d in (data, data ^ np.uint8(0xA5)))
        lists.append([{"one": int(a), "two": int(b)} for a, b in zip(one.view(np.int64), two.view(np.int64))])
    return pa.array(lists, pa.list_(pa.struct([("one", pa.int64()), ("two", pa.int64())])))


SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])


@F.arrow_udf(T.StructType().add("kept", "binary").add("removed", T.ArrayType(T.StructType().add("start", "long").add("stop", "long"))))
def without_repeats(texts: pa.Array, runs: pa.Array, firsts: pa.Array) -> pa.Array:
    """What is left of each text, and the spans removed, from its runs of strings that may repeat
    and those of them that are the first of their kind."""
    kept, removed = [], []
    runs, firsts = span_lists(runs), span_lists(firsts)
    for text, run, first in zip(texts, runs, firsts):
        data = text.as_py() or b""
        if not len(run[0]):
            kept.append(data)
            removed.append([])
            continue
        change = np.zeros(len(data) + 1, np.int64)
        for sign, (at, n) in ((1, run), (-1, first)):
            np.add.at(change, at, sign)
            np.add.at(change, at + n, -sign)
        again = np.flatnonzero(np.cumsum(change) > 0)
        cover = np.zeros(len(data) + 1, np.int64)
        cover[again] += 1
        np.subtract.at(cover, again + REPEAT_BYTES, 1)
        gone = np.cumsum(cover) > 0
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
        removed.append([{"start": int(a), "stop": int(b)} for a, b in edges.reshape(-1, 2)])
        kept.append(np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes())
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.list_(SPAN))], ["kept", "removed"])


def span_lists(lists: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(at, n) arrays of each list of such structs; a null list is empty."""
    ends = np.cumsum(np.r_[0, pc.fill_null(pc.list_value_length(lists), 0).to_numpy()])
    spans = lists.flatten()
    at, n = (spans.field(name).to_numpy(zero_copy_only=False) for name in ("at", "n"))
    return [(at[a:b], n[a:b]) for a, b in zip(ends, ends[1:])]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, kept, removed) for each row of ``docs`` (doc_id, text): the bytes that stay and
    the spans that go.

    A byte goes if it lies in a 100-byte string that also starts earlier: in a document of a
    smaller id, or earlier in the same. Strings are judged on the input. Shorter and null texts lose
    nothing. A row given several times counts once, and each of its copies keeps what it keeps;
    other rows must not share an id.
    """
    docs = docs.select("doc_id", "text")
    runs = docs.select("doc_id", F.explode(runs_of(F.col("text"))).alias("run")).select("doc_id", "run.*")
    repeated = runs.groupBy("key").agg(F.sum(F.when(F.col("again"), 2).otherwise(1)).alias("times")).where("times > 1")
    suspects = stored(runs.join(repeated.select("key"), "key", "left_semi"), "suspect-runs")
    pieces = suspects.groupBy("key", "hash", "n").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("again").alias("again"))
    pieces = stored(pieces.select("key", "n", "again", "first.*"), "pieces")
    keys = pieces.groupBy("key").agg(F.count("*").alias("texts"), F.max("again").alias("mixed"))
    pieces = stored(pieces.join(keys.withColumn("mixed", F.expr("mixed OR texts > 1")), "key"), "pieces-by-key")
    alone = pieces.where("NOT mixed").select("doc_id", "at", "n")
    wanted = pieces.where("mixed").groupBy("doc_id").agg(F.collect_list(F.struct("key", "texts", "at", "n")).alias("runs"))
    cut = docs.join(wanted, "doc_id").select("doc_id", F.col("text").cast("binary").alias("data"), F.explode("runs").alias("run"))
    piece = F.substring("data", F.col("run.at").cast("int") + 1, (F.col("run.n") + REPEAT_BYTES - 1).cast("int"))
    texts = stored(cut.select("run.key", "run.texts", piece.alias("piece"), "doc_id", "run.at"), "piece-texts")
    shards = texts.where(F.col("texts") <= KEY_TEXTS).drop("texts").repartition("key").sortWithinPartitions("key")
    sorted_ones = shards.mapInArrow(first_places, "doc_id bigint, at bigint, n bigint")
    strings = texts.where(F.col("texts") > KEY_TEXTS).select("doc_id", "at", F.posexplode(string_hashes("piece")).alias("i", "hash"))
    single = strings.groupBy("hash").agg(F.min(F.struct("doc_id", (F.col("at") + F.col("i")).alias("at"))).alias("first"))
    firsts = alone.union(sorted_ones).union(single.select("first.doc_id", "first.at", F.lit(1).cast("long")))
    firsts = stored(firsts.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("firsts")), "first-strings")
    suspects = suspects.groupBy("doc_id").agg(F.collect_set(F.struct("at", "n")).alias("runs"))
    marked = docs.join(suspects.join(firsts, "doc_id", "left"), "doc_id", "left")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return marked.select("doc_id", "text", without_repeats(data, F.col("runs"), F.col("firsts")).alias("result")).select(
        "doc_id", "text", "result.kept", "result.removed"
    )


def repeated_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what stays."""
    result = remove_repeats(read_table(spark, tables_dir, "documents"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return result.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
