"""Scores, scans, mixes, shards and chats on small made-up rows, and laws on the test tables."""

from __future__ import annotations

import os
import re
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import contamination, licenses, mixing, quality, quotations, shards, token_counts
from quayside.llm.gam import AdditiveModel

SCHEMA = "doc_id bigint, text string, source string"


def test_shards_take_every_row_into_gapless_slots(spark):
    texts = ["same text " * 20] * 200 + [f"text {i} " * (i % 50) for i in range(800)] + [None, ""]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("shard", F.lit("clash"))
    got = shards.shard_by_bytes(docs, shards=7).toPandas()
    assert sorted(got.doc_id) == list(range(len(texts)))
    assert got["size"].sum() == sum(len((t or "").encode()) + 16 for t in texts)
    by_shard = got.groupby("shard")["size"].sum()
    assert len(by_shard) == 7 and by_shard.max() - by_shard.min() < 2 * got["size"].max()
    assert got.groupby("shard").slot.apply(lambda s: sorted(s) == list(range(len(s)))).all()
    assert shards.shard_by_bytes(docs.limit(0)).count() == 0


def reshared(sizes, weights, share, most):
    """Targets by resharing the excess until no source is above its cap."""
    budget, open_ = share * sum(sizes), set(range(len(sizes)))
    target = [0.0] * len(sizes)
    while True:
        left = budget - sum(target[i] for i in range(len(sizes)) if i not in open_)
        for i in open_:
            target[i] = left * weights[i] / sum(weights[j] for j in open_)
        above = {i for i in open_ if target[i] > most * sizes[i]}
        if not above:
            return target
        for i in above:
            target[i] = most * sizes[i]
        open_ -= above


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(2)
    sources = ["b", "a", "é", "", None]
    rows = [(i, "w " * int(rng.integers(0, 30)), sources[int(rng.integers(0, 5)) if i % 3 else 0]) for i in range(900)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], SCHEMA)).toPandas()
    assert dict(zip(mixed.doc_id, mixed.repeats)) == dict(zip(again.doc_id, again.repeats))
    assert len(mixed) == len(rows) and mixed.repeats.max() <= 2
    order = ["", "a", "b", "é", None]
    size = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in order}
    want = reshared([size[s] for s in order], [3, 1, 2, 3, 1], 1.5, 2.0)
    for source, target in zip(order, want):
        part = mixed[mixed.source.isna()] if source is None else mixed[mixed.source == source]
        assert part.target.iloc[0] == pytest.approx(target)
        assert abs((part["size"] * part.repeats).sum() - target) <= 30


def test_license_forms(spark):
    texts = [
        licenses._MIT.upper().replace("SUBLICENSE", "sub-licence").replace("\n", " \n\n "),
        "Copyright (c) 2020 Someone Made Up\n" + licenses._ISC,
        "Some text.\nReleased under the MIT Licence!\nMore text.",
        "A story about the MIT License.",
        None,
        "...",
    ]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    known = spark.createDataFrame(licenses.KNOWN_LICENSES, "license_id string, text string")
    got = {r.doc_id: (r.license_id, r.notice_ids) for r in licenses.scan_licenses(docs, known).collect()}
    assert got == {0: ("MIT", []), 1: ("ISC", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_full_license_texts_however_wrapped(spark):
    texts = dict(licenses.license_texts())
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"} <= set(texts)
    rows = []
    for license_id, text in licenses.license_texts():
        rows.append((license_id, text))
        for width in (50, 73):
            # Copyright statements keep their own lines.
            parts = re.split(r"\n\s*\n|(?m:^(?=\W*Copyright (?:\(|\[)))|(?<=\.)\n(?=All rights)|(?<=reserved\.)\n", text)
            whole = [p if re.match(r"\W*Copyright (?:\(|\[)", p) else textwrap.fill(p, width, break_on_hyphens=False) for p in parts]
            rows.append((license_id, "\n\n".join(whole)))
    docs = spark.createDataFrame([(i, text, None) for i, (_, text) in enumerate(rows)], SCHEMA)
    known = spark.createDataFrame(licenses.KNOWN_LICENSES, "license_id string, text string")
    got = {r.doc_id: r.license_id for r in licenses.scan_licenses(docs, known).collect()}
    assert [(i, got[i]) for i in range(len(rows))] == [(i, license_id) for i, (license_id, _) in enumerate(rows)]


def test_quotes_lead_to_their_authors(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "user", "Where is the ship?\nI wait here."),
        (1, 1, "assistant", "> where is the  ship\n\nIn the harbour."),
        (1, 2, "user", "> > Where is the ship?\n> I wait here.\n>\nSo do I."),
        (1, 3, "user", "> > I wait here.\n> In the harbour.\nWhich one?"),
        (1, 4, "user", "> never said\nNew topic"),
        (2, 0, "user", None),
        (None, None, None, "> quote"),
    ]
    got = quotations.link_replies(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    got = {(r.conv_id, r.turn): (r.reply_turn, r.linked, r.place, r.text) for r in got.collect()}
    assert got[1, 1] == (0, True, 1, "In the harbour.")
    assert got[1, 2] == (0, True, 2, "So do I.")
    assert got[1, 3] == (1, True, 3, "Which one?")
    assert got[1, 4] == (3, False, 4, "New topic")
    assert got[2, 0] == (None, False, 0, "") and got[None, None] == (None, False, 0, "")


def edit_search(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distance_and_leaks(spark):
    rng = np.random.default_rng(4)
    for _ in range(200):
        item = "".join(rng.choice(list("abc"), rng.integers(1, 90)))
        text = "".join(rng.choice(list("abc"), rng.integers(0, 60)))
        assert contamination.best_match(item, text)[0] == edit_search(item, text)
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from the old stone bridge"
    texts = [
        "Before. " + item.upper().replace(" ", "\n") + " After.",
        "x " + item.replace("quick", "quikc").replace("stone", "stne") + " y",
        item[:60],
        None,
        "nothing of the kind",
    ]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id bigint, text string")
    got = {r.doc_id: [(h.item_id, h.edits) for h in r.leaks] for r in contamination.find_leaks(docs, benchmark).collect()}
    assert got == {0: [(7, 0)], 1: [(7, 3)], 2: [], 3: [], 4: []}


def test_leak_of_an_item_that_repeats_a_piece():
    refrain, end = "abcdefghijklmn", "opqrstuvwxyz01"
    matcher = contamination.Matcher([(5, refrain + refrain + end)])
    text = "before " + refrain.replace("g", "9") + refrain + end + " after"
    assert matcher.hits(text) == [{"item_id": 5, "start": 7, "edits": 1}]


def test_additive_model_learns_pairs():
    x = np.random.default_rng(6).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = AdditiveModel().fit(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert np.allclose(AdditiveModel().fit(x[:5], np.ones(5)).scores(x[:2]), 6 / 7)


def test_quality_holds_on_unseen_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs.select("doc_id", "text"), labels).toPandas()
    assert (scored.held_out == [zlib.crc32(str(i).encode()) % 3 == 1 for i in scored.doc_id]).all()
    unseen = scored[scored.held_out].merge(labels.toPandas(), on="doc_id")
    assert ((unseen.score >= 0.5) == (unseen.quality == 1)).mean() > 0.9
    assert len(scored) == docs.count() and scored.score.between(0, 1).all()


def test_token_counts_equal_the_tokenizer(spark, sf001):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = [None, "", " ", "  a b ", "\n\n", "a" * 21, "日本語①\0x", "<s> </s>", " " * 100, "x" * 9000, "ab c" * 3000, "▁▁ a", "🙂" * 5]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source")
    docs = docs.union(spark.createDataFrame([(-i, t, None) for i, t in enumerate(odd, 1)], SCHEMA))
    got = token_counts.with_token_counts(docs, model).toPandas()
    want = sentencepiece.SentencePieceProcessor(model_file=model).encode([t or "" for t in got.text])
    assert list(got.n_tokens) == [len(t) for t in want]


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = first = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == first.columns
    result = corpus_pipeline.run(spark, odd)
    assert set(result.columns) == {*first.columns, "size", "shard", "slot"}
    assert 0 < result.select("doc_id").distinct().count() < first.count()


def test_stages_leave_columns_of_any_name_alone(spark, odd):
    names = ["score", "held_out", "leaks", "size", "copy", "repeats", "a.b"]
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "source", *[F.lit(n).alias(n) for n in names])
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_leaks, corpus_pipeline.mix):
        result = stage(spark, docs, odd)
        assert result.columns == docs.columns
        assert [tuple(r) for r in result.select(*[F.col(f"`{n}`") for n in names]).distinct().collect()] == [tuple(names)]


def test_short_items_match_whole_words():
    matcher = contamination.Matcher([(1, "art"), (2, "a")])
    found = {text: [(h["item_id"], h["start"]) for h in matcher.hits(text)] for text in ("Party time", "Modern art!", "is A b", "")}
    assert found == {"Party time": [], "Modern art!": [(1, 7)], "is A b": [(2, 3)], "": []}
