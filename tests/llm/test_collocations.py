"""Phrase counts and collocations against a plain count of every phrase."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.collocations import Words, collocations, count_keys, phrase_counts
from quayside.llm.words import byte_chunks

SCHEMA = "n_chars bigint, lang string, text string, since string, words string"


def every_phrase(rows, longest):
    counts = defaultdict(Counter)
    for _, lang, text, *_ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            found = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    return counts


def inside(part, whole):
    return any(whole[i : i + len(part)] == part for i in range(len(whole) - len(part) + 1))


def expected(rows, threshold, longest, top):
    result = []
    for lang, counts in every_phrase(rows, longest).items():
        total = sum(n for p, n in counts.items() if len(p) == 1)
        phrases = {p: n for p, n in counts.items() if len(p) > 1 and n >= threshold}
        ranked = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and 2 * b >= a and inside(p, q) for q, b in phrases.items()):
                continue
            cuts = [(1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, with odd separators, nulls, repeated rows and one very long text."""
    rng = random.Random(3)
    vocabulary = ["New", "york", "the", "é", "\x00", "city", "a", "b", "Ärger", "of", "日本"]
    text = lambda size: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "\x0b", "!"]) for _ in range(size))
    made = [(i, rng.choice(["en", "fr", None, "", "und"]), text(rng.randrange(40)), "x", "y") for i in range(400)]
    same = (1, "en", "rare words stand here, rare words stand there", None, None)
    return made + [same] * 12 + [(2, "en", None, "", ""), (3, "de", "", "", ""), (4, "fr", text(20_000), "", "")]


@pytest.mark.parametrize("longest, shards, slots", [(3, 3, 1 << 24), (4, 2, 1 << 16), (2, 1, 64)])
def test_collocations_match_every_phrase(spark, rows, longest, shards, slots):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = collocations(docs, 10, longest, 30, shards, slots)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 10, longest, 30)


def test_every_phrase_sees_each_shard_once(spark, rows):
    """Phrases that reach the threshold late, in any shard, are still counted in full."""
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4).select("lang", "text")
    got = {(r.lang, r.phrase): r.n for r in phrase_counts(docs, 25, 3, 4).collect()}
    want = every_phrase(rows, 3)
    totals = {(lang, None): sum(n for p, n in c.items() if len(p) == 1) for lang, c in want.items()}
    totals |= {("de", None): 0}
    assert got == totals | {(lang, " ".join(p)): n for lang, c in want.items() for p, n in c.items() if n >= 25}


def test_phrases_that_share_an_entry_are_counted_in_full():
    """Made-up texts, and a table of few entries that fill up at different steps."""
    rng = random.Random(5)
    shards = [[" ".join(rng.choices("abcdefgh", k=60)) for _ in range(4)] for _ in range(3)]
    texts = [Words(*next(byte_chunks(pa.array(shard))), "en") for shard in shards]
    since = np.random.default_rng(1).integers(1, 4, 64).astype(np.uint8)
    counted = Counter()
    for step in range(7):
        for _, length, keys, counts in count_keys(texts[step % 3], step, 3, 3, np.where(since <= step, since, 0)):
            if length == 3:
                counted.update(dict(zip(keys.tolist(), counts.tolist())))
    assert sum(counted.values()) == sum(len(t.keys) - 2 * 4 for t in texts)


def test_tables_of_earlier_scans_are_removed(spark, rows, monkeypatch):
    """Each scan broadcasts a new table; only the one of the last cycle stays on disk."""
    made, broadcast = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: made.append(broadcast(self, value)) or made[-1])
    phrase_counts(spark.createDataFrame(rows, SCHEMA).select("lang", "text"), 25, 3, 2)
    assert len(made) > 2 and [os.path.exists(b._path) for b in made] == [False] * (len(made) - 1) + [True]


def test_empty_table(spark, rows):
    assert collocations(spark.createDataFrame(rows, SCHEMA).limit(0)).count() == 0
