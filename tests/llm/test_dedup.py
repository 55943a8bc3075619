"""Copies, near copies and repeated passages against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import exact_copies, near_copies, repeated_bytes, suffixes
from quayside.llm.components import connected_components

SCHEMA = "doc_id bigint, text string"
WORDS = [f"w{i}" for i in range(400)]


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), SCHEMA)


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_copies_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    texts = [None, "", " \n ", "one two", "One  TWO", "one two three", "É one", "é one"]
    for _ in range(12):
        base = list(rng.choice(WORDS, 60))
        for edits in (0, 0, 1, 2, 3, 6):
            copy = list(base)
            for at in rng.integers(0, 60, edits):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    label = list(range(1, len(texts) + 1))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and label[i] != label[j]:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    got = {r.doc_id: r for r in near_copies.near_copies(docs_of(spark, texts)).collect()}
    assert [got[i].component_id for i in range(1, len(texts) + 1)] == label
    assert [got[i].n_shingles for i in range(1, len(texts) + 1)] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_copies_of_large_nodes(spark, monkeypatch):
    """Nodes beyond the exhaustive size branch further and still link a group of close copies."""
    monkeypatch.setattr(near_copies, "NODE_DOCS", 8)
    base = [f"x{i}" for i in range(300)]
    texts = [" ".join([*base[:i], f"y{i}", *base[i + 1 :]]) for i in range(60)]
    got = near_copies.near_copies(docs_of(spark, texts)).collect()
    assert {r.component_id for r in got} == {1}


def test_near_copies_within_shared_boilerplate(spark, monkeypatch):
    """In a family larger than a node, alike at 0.71, pairs at 0.754 are linked and nothing else is."""
    monkeypatch.setattr(near_copies, "NODE_DOCS", 50)
    shared = [f"s{i}" for i in range(254)]
    texts = [
        " ".join([*shared, *[f"pair{i // 2}-{k}" for k in range(8)], *[f"own{i}-{k}" for k in range(42)]]) for i in range(600)
    ]
    got = near_copies.near_copies(docs_of(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - (i + 1) % 2 for i in range(1, 601)}


def test_rare_shingles_part_no_linked_documents(spark, monkeypatch):
    """Whatever the size of a group, any two linked documents of it meet in some node."""
    monkeypatch.setattr(near_copies, "NODE_DOCS", 10)
    rng = np.random.default_rng(7)
    base = [f"x{i}" for i in range(200)]
    texts = []
    for i in range(60):
        copy = list(base)
        for at in rng.integers(0, 200, i % 7):
            copy[at] = f"y{i}"
        texts.append(" ".join(copy[: 200 - rng.integers(0, 50)]))
    alone = spark.createDataFrame([], "node bigint, component bigint")
    nodes = {}
    for row in near_copies.rare_nodes(docs_of(spark, texts), alone).collect():
        nodes.setdefault(row.node, set()).add(row.doc_id - 1)
    met = {pair for node in nodes.values() for pair in itertools.combinations(sorted(node), 2)}
    sets = [shingles(t) for t in texts]
    pairs = itertools.combinations(range(60), 2)
    linked = {(i, j) for i, j in pairs if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
    assert len(linked) > 100 and linked <= met
    assert max(map(len, nodes.values())) < 60


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (61, 60), (60, 50)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50, 61: 50}


def test_suffix_arrays_and_common_prefixes():
    rng = np.random.default_rng(1)
    for _ in range(200):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 60)).astype(np.uint8) + 97
        raw = bytes(text)
        order = suffixes.suffix_array(text)
        assert list(order) == sorted(range(len(raw)), key=lambda i: raw[i:])
        common = suffixes.permuted_prefixes(text, order)
        for a, b in zip(order, order[1:]):
            shared = next((k for k, (x, y) in enumerate(zip(raw[a:], raw[b:])) if x != y), len(raw) - max(a, b))
            assert common[b] == shared


def brute_removal(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        out.append((bytes(np.frombuffer(data, np.uint8)[~gone]), int((np.diff(np.r_[0, gone.astype(int)]) > 0).sum())))
    return out


@pytest.mark.parametrize("key_texts", [5000, 5])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, key_texts):
    monkeypatch.setattr(repeated_bytes, "KEY_TEXTS", key_texts)
    rng = np.random.default_rng(5)
    texts = ["a" * 500, "ab" * 300, "x" + "ab" * 90 + "y", "a" * 99, None, "", "é" * 200, "q" * 3 + "é" * 80 + "r" * 120]
    texts += [f"before {i} " * 20 + "a passage that all share " * 6 + f"after {i} " * 20 for i in range(30)]
    texts += ["".join(rng.choice(list("ab"), 400)) for _ in range(5)] + ["".join(rng.choice(["abc" * 9, "cab" * 7], 12)) for _ in range(20)]
    got = {r.doc_id: r for r in repeated_bytes.remove_repeats(docs_of(spark, texts)).collect()}
    want = brute_removal(texts)
    assert [(bytes(got[i].kept), len(got[i].removed)) for i in range(1, len(texts) + 1)] == want


def test_rows_given_twice_keep_their_text(spark):
    once = " ".join(WORDS[:90])
    rows = [(1, once), (1, once), (2, "before " + once), (3, None), (3, None)]
    got = repeated_bytes.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in got) == [(1, once), (1, once), (2, "before "), (3, ""), (3, "")]


def stream_groups(spark, docs, folder, **options):
    docs.write.mode("append").parquet(f"{folder}/in")
    arriving = spark.readStream.schema(docs.schema).parquet(f"{folder}/in").withColumn("file", F.col("_metadata.file_path"))
    return exact_copies.update_groups(arriving, f"{folder}/work", **options)


def expected_copies(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    out = {}
    for text, members in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        out |= {i: (min(members)[1], len(members), digest) for _, i in members}
    return out


def test_exact_copies_arrive_in_parts_and_digests_may_collide(spark, tmp_path):
    rows = [(1, "a b"), (2, "ab"), (3, "a  b"), (4, None), (5, ""), (6, " "), (7, "é "), (8, "é"), (9, "abc"), (10, "ab\n c")]
    one_letter = lambda text: F.substring(F.sha2(text, 256), 1, 0)  # all texts share this digest
    for name, options in (("sha", {}), ("weak", {"digest": one_letter})):
        folder = str(tmp_path / name)
        stream_groups(spark, spark.createDataFrame(rows[:6], SCHEMA), folder, **options)
        groups = stream_groups(spark, spark.createDataFrame(rows[6:], SCHEMA), folder, **options)
        got = exact_copies.mark_copies(spark.createDataFrame(rows, SCHEMA), groups, **options).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == expected_copies(rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_copies.near_copies(none).count() == 0
    assert repeated_bytes.remove_repeats(none).count() == 0
