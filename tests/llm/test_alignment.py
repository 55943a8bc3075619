"""Token alignment against a plain walk over the bytes of each text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.alignment import align_tokens, byte_level_tokens, encoder, piece_tokens
from quayside.llm.perfect_hash import PerfectHash
from quayside.llm.words import byte_chunks

SCHEMA = "doc_id bigint, text string, tokens string, doc string"


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walked(texts, files):
    """Expected columns, from tokens that carry their bytes one by one."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    first = tokenizers.Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    owner = {c: b for b, c in byte_names().items()}
    docs = []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = [(i, bytes(owner[c] for c in first.id_to_token(i))) for i in (first.encode(" " + text, add_special_tokens=False).ids if text else [])]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes.fromhex(piece[3:5]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        same = whole and b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole
        docs.append(([], []) if not same else (a, b))
    links, groups = [], []
    for a, b in docs:
        at_a, at_b = ([k for k, (_, t) in enumerate(side) for _ in t] for side in (a, b))
        links.append([(a[i][0], b[j][0]) for i, j in dict.fromkeys(zip(at_a, at_b))])
        ends_a, ends_b = ({sum(len(t) for _, t in side[: k + 1]) for k in range(len(side))} for side in (a, b))
        text, begin = [], 0
        for end in sorted(ends_a & ends_b):
            inside = []
            for side in (a, b):
                places = np.cumsum([0] + [len(t) for _, t in side])
                inside.append(",".join(str(i) for (i, _), p in zip(side, places) if begin <= p < end))
            text.append("|".join(inside))
            begin = end
        groups.append(text)
    counts = Counter(pair for each in links for pair in set(each))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [
        (len(a), len(b), len(g), len(e), sum(counts[p] == best[p[0]] for p in e), sum(counts[p] for p in e),
         hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for (a, b), e, g in zip(docs, links, groups)
    ]


def byte_names():
    names, extra = {}, 0
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            names[byte] = chr(byte)
        else:
            names[byte], extra = chr(256 + extra), extra + 1
    return names


def test_alignment_matches_a_walk_over_bytes(spark, files):
    """Made-up texts: odd characters, special tokens as text, a mark that one tokenizer takes for a
    space, repeated rows, nulls and a long text."""
    texts = ["Hello, wörld! 日本語 🙂", "<|endoftext|> <s> </s>", "a▁b", None, "", " ", "  x\n\n\ty ", "\x00\x01é", "don't stop"]
    texts += ["unbelievable tokenization of words " * 60] + ["the same text, twice"] * 2 + [f"number {i} of many" for i in range(700)]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = align_tokens(docs, *files)
    assert got.columns == ["doc_id", "tokens", "doc", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = {r[0]: tuple(r)[3:] for r in got.collect()}
    assert [rows[i] for i in range(len(texts))] == walked(texts, files)


def test_tokenizers_get_joined_stretches(files, monkeypatch):
    """Made-up texts of many different words, whose tokens are those of the whole texts."""
    import sentencepiece

    handed = []

    class Recorded(sentencepiece.SentencePieceProcessor):
        def encode(self, texts, **options):
            handed.extend(texts)
            return super().encode(texts, **options)

    texts = [" ".join(f"w{i * j}x" for j in range(300)) for i in range(1, 20)] + [" a b ", "c  d e", "é\u3000 f g", ""]
    whole = sentencepiece.SentencePieceProcessor(model_file=files[1]).encode(texts)
    monkeypatch.setattr(sentencepiece, "SentencePieceProcessor", Recorded)
    with open(files[0], encoding="utf-8") as tokenizer, open(files[1], "rb") as model:
        vocabularies = tokenizer.read(), model.read()
    encode = encoder(*vocabularies, byte_level_tokens(vocabularies[0]), piece_tokens(vocabularies[1]))
    found = encode(*next(byte_chunks(pa.array(texts))))
    assert found.field("b").to_pylist() == whole
    assert len(handed) < 100


def test_empty_tables(spark, files):
    docs = spark.createDataFrame([(1, None, None, None)], SCHEMA)
    assert tuple(align_tokens(docs, *files).first())[3:] == (0, 0, 0, 0, 0, 0, "")
    assert align_tokens(docs.limit(0), *files).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 50_000])
def test_perfect_hash(size):
    keys = np.random.default_rng(size).choice(1 << 40, size, replace=False).astype(np.uint64)
    hashed = PerfectHash(keys)
    assert sorted(hashed.numbers(keys)) == list(range(size))
    assert (hashed.numbers(keys + np.uint64(1 << 41)) == -1).all()
