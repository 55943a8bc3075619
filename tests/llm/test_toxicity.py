"""Toxicity scores on made-up insults, on held-out documents and on odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quayside.llm.subwords import SubwordModel, subwords
from quayside.llm.toxicity import score_toxicity, toxicity_scores_job


def test_subwords_lie_inside_words():
    data = np.frombuffer(b" ab  abcd ", np.uint8)
    found = sorted((int(a), bytes(data[a : a + n])) for n, (at, _) in zip(range(3, 7), subwords(data, 18)) for a in at)
    assert found == [(0, b" ab"), (0, b" ab "), (1, b"ab "), (4, b" ab"), (4, b" abc"), (4, b" abcd"), (4, b" abcd "),
                     (5, b"abc"), (5, b"abcd"), (5, b"abcd "), (6, b"bcd"), (6, b"bcd "), (7, b"cd ")]


def test_unseen_misspellings_share_subwords():
    """Made-up insults: the forms asked for never occur in the texts that are learnt from."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 8)))
    insult = lambda: "grubblefink" + rng.choice(["", "s", "ed", "ish", "er", "ly"])
    text = lambda bad: " ".join(insult() if bad and i % 40 == 7 else word() for i in range(120))
    labels = np.arange(600) % 8 == 0
    model = SubwordModel().fit(pa.array([text(bad) for bad in labels]), labels.astype(float))
    unseen = [" ".join([*(word() for _ in range(60)), form]) for form in ("Grubblefinkster!", "xgrubblefink", "grubblefnik")]
    plain = [" ".join(word() for _ in range(60)) for _ in range(200)]
    assert (model.scores(pa.array(unseen)) > 0.7).all()
    assert (model.scores(pa.array(plain)) < 0.7).mean() > 0.99


def test_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = toxicity_scores_job(spark, tables).toPandas()
    assert list(scored.columns) == ["doc_id", "held_out", "score", "predicted"]
    assert (scored.held_out == [zlib.crc32(str(i).encode()) % 3 == 1 for i in scored.doc_id]).all()
    assert ((scored.score >= 0.7) == (scored.predicted == 1)).all() and scored.score.between(0, 1).all()
    unseen = scored[scored.held_out].merge(spark.read.parquet(f"{tables}/labels.parquet").toPandas(), on="doc_id")
    # Some languages have few toxic texts to learn from, and some labels follow from nothing in the text.
    assert unseen.predicted[unseen.toxic == 1].mean() > 0.7
    assert unseen.predicted[unseen.toxic == 0].mean() < 0.01


def test_one_insult_in_a_long_text():
    """Made-up words: length neither hides an insult nor makes up for one."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 8)))
    labels = np.arange(400) % 4 == 0
    model = SubwordModel().fit(pa.array([" ".join(["zwackel"] * int(bad) + [word() for _ in range(50)]) for bad in labels]), labels * 1.0)
    long = " ".join(word() for _ in range(20_000))
    both = pa.array([long, f"{long} Zwackels {long}", None, ""])
    assert list(model.scores(both) > 0.7) == [False, True, False, False]


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "a", 0), (2, "", "b", 0), (2, "", "b", 0), (None, "words", "c", 0), (4, "long " * 300_000, "d", 1)],
        "doc_id bigint, text string, score string, toxic int",
    )
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (4, 7), (None, 1)], "doc_id bigint, toxic int")
    got = score_toxicity(docs, labels)
    assert got.columns == ["doc_id", "text", "toxic", "held_out", "score"]
    assert got.count() == 5 and got.where("score IS NULL OR score NOT BETWEEN 0 AND 1 OR held_out IS NULL").isEmpty()
    assert score_toxicity(docs, labels.limit(0)).where(F.col("score") != 0.5).isEmpty()
    assert score_toxicity(docs.limit(0), labels).count() == 0
