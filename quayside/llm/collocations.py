"""Phrases whose words stand together more often than their parts let expect.

Phrases are counted by dynamic itemset counting. The corpus is cut into shards that are scanned
in turn, again and again, and phrases of all lengths are counted side by side, by a 64-bit key.
Words are counted from the first scan on. A longer phrase joins in with the shard after the one
at which both its parts, without its last and without its first word, have reached the
threshold, and leaves when it has seen every shard once. Phrases with a rare part are never
counted at all. A last cycle then counts the few phrases that got there by their text, so no
result depends on keys that two phrases may share.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm import words
from quayside.llm.frames import stored
from quayside.sources.tables import read_table

#: Shards that a full cycle scans.
SHARDS = 3
#: Phrases with fewer occurrences are neither extended nor scored.
THRESHOLD = 10
LONGEST = 3
#: Entries of the table that tells when a phrase reached the threshold, a power of two; a byte
#: each, broadcast. Phrases that share one may be counted in vain, which changes no result.
SLOTS = 1 << 24
#: Bits, a power of two, of the broadcast set of frequent phrases; shared ones do no harm either.
FREQUENT_BITS = 1 << 27
#: Bytes of text whose phrases a task counts at once.
CHUNK_BYTES = 1 << 19
#: A phrase gives way to a longer one that makes up this percentage of its occurrences.
ABSORBED_PERCENT = 50
TOP = 2000

PIECE_END = np.zeros(256, bool)
PIECE_END[list(b".,;:!?\n\v\f\r")] = True
WORD_END = PIECE_END.copy()
WORD_END[list(b" \t")] = True


def extended(phrases: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of phrases followed by one more word."""
    return words.mix(phrases * np.uint64(0x9E3779B97F4A7C15) + last)


def slots_of(keys: np.ndarray, slots: int) -> np.ndarray:
    return (keys & np.uint64(slots - 1)).astype(np.int64)


class Words:
    """The words of some texts in one language, with their keys and which are in one piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lang: str):
        self.data = data
        self.starts, self.ends, firsts = words.word_spans(data, offsets, WORD_END)
        salt = np.uint64(zlib.crc32(lang.encode()) << 32 | len(lang))
        self.keys = words.mix(words.span_hashes(words.prefix_hashes(data, lower=True), self.starts, self.ends) ^ salt)
        breaks = np.cumsum(PIECE_END[data], dtype=np.int32)
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        same = (breaks[self.ends[:-1] - 1] == breaks[self.starts[1:]]) & (text[1:] == text[:-1])
        #: Whether the word after each goes on with its piece.
        self.goes_on = np.r_[same, np.zeros(min(1, len(text)), bool)]

    def longer(self, at: np.ndarray, keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From all phrases of one word less, by first word and key, those of ``length`` words:
        first words, keys, and where the phrase without the last word stands among the former."""
        which = np.flatnonzero(self.goes_on[at + (length - 2)])
        at = at[which]
        return at, extended(keys[which], self.keys[at + (length - 1)]), which


def count_keys(text: Words, step: int, shards: int, longest: int, since: np.ndarray) -> Iterator[tuple]:
    """(since, length, keys, counts) of the phrases that ``step`` has to count. ``since`` has for
    each entry the first step at which longer phrases may use it, 0 for none."""
    at, keys = np.arange(len(text.keys)), text.keys
    if step < shards:
        yield 0, 1, *np.unique(keys, return_counts=True)
    known = since[slots_of(keys, len(since))]
    for length in range(2, longest + 1):
        by_first = np.zeros(len(text.keys) + 1, since.dtype)
        by_first[at] = known
        at, keys, which = text.longer(at, keys, length)
        left, right = known[which], by_first[at + 1]
        active = (left > 0) & (right > 0)
        at, keys, begins = at[active], keys[active], np.maximum(left, right)[active]
        for begin in np.flatnonzero(np.bincount(begins)):
            if begin <= step < begin + shards:
                yield int(begin), length, *np.unique(keys[begins == begin], return_counts=True)
        known = since[slots_of(keys, len(since))]
        # A shared entry may be older than the phrase's own count, which longer phrases need.
        known = np.maximum(known, begins) * (known > 0)


def count_texts(text: Words, longest: int, frequent: np.ndarray) -> Iterator[tuple]:
    """(length, phrases, counts) of the phrases whose key is in the bit set ``frequent``."""
    inside = words.LOWER[text.data[~WORD_END[text.data]]]
    lengths = np.r_[0, np.cumsum(text.ends - text.starts)].astype(np.int64)
    names = pa.LargeStringArray.from_buffers(len(text.starts), pa.py_buffer(lengths), pa.py_buffer(inside))
    at, keys = np.arange(len(text.keys)), text.keys
    for length in range(1, longest + 1):
        if length > 1:
            at, keys, _ = text.longer(at, keys, length)
        slot = slots_of(keys, 8 * len(frequent))
        found = frequent[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0
        at, keys = at[found], keys[found]
        parts = [names.take(pa.array(at + k)) for k in range(length)]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if length > 1 else parts[0]
        counted = pc.value_counts(phrases)
        yield length, counted.field("values"), counted.field("counts")


def texts_by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        langs = batch.column(0)
        for lang in pc.unique(langs).to_pylist():
            for chunk in words.byte_chunks(batch.column(1).filter(pc.equal(langs, lang)), CHUNK_BYTES):
                yield lang, Words(*chunk, lang)


def scan(docs: DataFrame, step: int, shards: int, longest: int, shared: Broadcast[np.ndarray]) -> DataFrame:
    """(since, words, key, n) for the phrases of one shard (lang, text) that are due, partly added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text in texts_by_lang(batches):
            for begin, length, keys, counts in count_keys(text, step, shards, longest, shared.value):
                same = [pa.array(np.full(len(keys), v, np.int32)) for v in (begin, length)]
                columns = [*same, pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["since", "words", "key", "n"])

    return docs.mapInArrow(count, "since int, words int, key bigint, n bigint")


def bit_set(keys: DataFrame, bits: int) -> np.ndarray:
    """A set of ``bits`` bits with one for each ``key``; no more than these are collected."""
    slot = F.col("key").bitwiseAND(F.lit(bits - 1)) + 1
    blocks = keys.groupBy(F.bitmap_bucket_number(slot).alias("block"))
    out = np.zeros(max(bits // 8, 1 << 12), np.uint8)
    for row in blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("part")).collect():
        begin = (row["block"] - 1) * len(row["part"])
        out[begin : begin + len(row["part"])] = np.frombuffer(row["part"], np.uint8)
    return out[: bits // 8]


def frequent_keys(texts: DataFrame, threshold: int, longest: int, shards: int, slots: int) -> DataFrame:
    """The keys of all phrases of up to ``longest`` words that occur ``threshold`` times in
    ``texts`` (shard, lang, text), and perhaps some more."""
    since = np.zeros(slots, np.uint8)
    counted, done, step, end = None, [], 0, shards
    while step < end:
        shared = texts.sparkSession.sparkContext.broadcast(since)
        rows = scan(texts.where(F.col("shard") == step % shards).select("lang", "text"), step, shards, longest, shared)
        if counted is not None:
            rows = rows.union(counted)
        rows = stored(rows.groupBy("since", "words", "key").agg(F.sum("n").alias("n")), "phrase-counts", "since")
        shared.destroy()  # every executor has a copy on its disk
        rows = rows.select("since", "words", "key", "n")
        # Phrases that have now seen every shard leave; the others are carried on.
        frequent = F.col("n") >= threshold
        done.append(rows.where((F.col("since") == step - shards + 1) & frequent).select("key"))
        counted = rows.where(F.col("since") > step - shards + 1)
        reached = bit_set(rows.where(frequent & (F.col("words") < longest)), slots)
        new = np.unpackbits(reached, bitorder="little").astype(bool) & (since == 0)
        step += 1
        if new.any():
            since[new] = step
            end = step + shards
    return reduce(DataFrame.union, done)


def phrase_counts(
    docs: DataFrame, threshold: int = THRESHOLD, longest: int = LONGEST, shards: int = SHARDS, slots: int = SLOTS
) -> DataFrame:
    """(words, lang, phrase, n): occurrences of each phrase of up to ``longest`` words that occurs
    ``threshold`` times in its language in ``docs`` (lang, text). Each language also has a row
    of 0 words and a null phrase with the number of all its words."""
    if longest * shards > 250 or slots & (slots - 1) or slots < 8:
        raise ValueError("longest times shards must not exceed 250, slots must be a power of two from 8 on")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    texts = stored(texts.withColumn("shard", F.spark_partition_id() % shards), "phrase-shards", "shard")
    shared = docs.sparkSession.sparkContext.broadcast(
        bit_set(frequent_keys(texts, threshold, longest, shards, slots), FREQUENT_BITS)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["words", "lang", "phrase", "n"]
        for lang, text in texts_by_lang(batches):
            total = [pa.array([0], pa.int32()), pa.array([lang]), pa.nulls(1, pa.string()), pa.array([len(text.keys)])]
            yield pa.RecordBatch.from_arrays(total, names=names)
            for length, phrases, counts in count_texts(text, longest, shared.value):
                same = [pa.array(np.full(len(phrases), length, np.int32)), pa.repeat(lang, len(phrases))]
                yield pa.RecordBatch.from_arrays([*same, phrases.cast(pa.string()), counts], names=names)

    rows = texts.select("lang", "text").mapInArrow(count, "words int, lang string, phrase string, n bigint")
    counts = rows.groupBy("words", "lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("words") == 0) | (F.col("n") >= threshold))


def cut_words(phrase: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def collocations(
    docs: DataFrame,
    threshold: int = THRESHOLD,
    longest: int = LONGEST,
    top: int = TOP,
    shards: int = SHARDS,
    slots: int = SLOTS,
) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text), best first.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; a phrase is two to ``longest``
    neighbouring words that occur ``threshold`` times. Cut in two, it scores a million times
    a^2 / (l * r) for a, l and r occurrences of the phrase and of its parts, rounded down; its
    weakest cut counts, the first of equals. Phrases of which a longer one makes up half the
    occurrences are left out. ``n`` is the number of words of the language.

    Null languages are ``und``; null and empty texts have no words; repeated rows count each time;
    ties go to the more frequent phrase, then by its bytes; other columns are not used.
    """
    counts = stored(phrase_counts(docs.select("lang", "text"), threshold, longest, shards, slots), "phrases")
    totals = counts.where("words = 0").select("lang", "n")
    frequent = counts.where("words > 0")
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    part = lambda side, n: frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("first", cut_words(F.col("phrase"), F.lit(1), F.col("k")))
    cuts = cuts.withColumn("rest", cut_words(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k")))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    wide = lambda c: f"CAST({c} AS DECIMAL(15, 0))"
    score = F.expr(f"({wide('a')} * {wide('a')} * 1000000) DIV ({wide('l')} * {wide('r')})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("words > 2").withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
    inner = inner.withColumn("begin", F.explode(F.expr("sequence(1, words - size + 1)")))
    inner = inner.groupBy("lang", cut_words(F.col("phrase"), F.col("begin"), F.col("size")).alias("phrase"))
    scored = scored.join(inner.agg(F.max("a").alias("longer")), ["lang", "phrase"], "left")
    scored = scored.where(F.coalesce(100 * F.col("longer") < ABSORBED_PERCENT * F.col("a"), F.lit(True)))

    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # The best of each part of a language first, so that no task ranks all its phrases.
    part_rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(32))).orderBy(*best))
    ranked = scored.withColumn("rank", part_rank).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    ranked = ranked.where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations(read_table(spark, tables_dir, "documents"))
