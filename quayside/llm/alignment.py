"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes. A token of one and a token of the other are linked where their
bytes overlap. The distinct pairs of linked tokens get numbers from a minimal perfect hash, so each
task counts documents in a plain vector, and the vectors are added up in two steps. A second pass
aligns the documents again and looks the counts up.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import column, packed, step_settings, stored, unpacked
from quayside.llm.perfect_hash import PerfectHash
from quayside.llm.words import byte_chunks
from quayside.sources.tables import read_table

#: Bytes of text that are tokenized at once, and documents that are aligned at once.
CHUNK_BYTES = 500_000
CHUNK_DOCS = 500
#: Stretches of text that are joined for the tokenizers, which take a while to start on each text.
JOINED = 64
#: First bytes of white space outside ASCII in UTF-8.
OPENS_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: New pairs that a task gathers before it merges them into those it knows.
MERGE_PAIRS = 1 << 20
#: Counts that travel together when vectors are added up, and tasks whose vectors are added first.
SLICE = 1024
FIRST_SUM = 64

TOKENS = "struct<a: array<int>, b: array<int>>"
RESULT = "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, n_best: bigint, count_sum: bigint, groups_sha256: string>"


def byte_level_tokens(tokenizer_json: str) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary. There, printable Latin-1 characters
    stand for their own byte and the characters from U+0100 on for the other bytes in order."""
    from tokenizers import Tokenizer

    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True)
    out = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, number in vocabulary.items():
        out[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return out


def piece_tokens(model: bytes) -> list[bytes]:
    """The bytes of each piece of a SentencePiece model with byte fallback."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    text = lambda i: pieces.id_to_piece(i)
    return [
        bytes([int(text(i)[3:-1], 16)]) if pieces.is_byte(i) else text(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]


def stretches(data: np.ndarray, offsets: np.ndarray, cut: bool) -> tuple[pa.Array, np.ndarray]:
    """The texts, cut at single spaces between words if ``cut``, and the text of each stretch."""
    at = np.zeros(0, np.int64)
    if cut:
        inner = ~beside_space(data)
        space = data == ord(" ")
        space[offsets[:-1][np.diff(offsets) > 0]] = space[offsets[1:][np.diff(offsets) > 0] - 1] = False
        at = np.flatnonzero(space[1:-1] & inner[:-2] & inner[2:]) + 1
    begins = np.sort(np.r_[offsets[:-1][np.diff(offsets) > 0], at + 1])
    text = np.searchsorted(offsets, begins, side="right") - 1
    kept = np.ones(len(data), bool)
    kept[at] = False
    ends = np.r_[begins - np.searchsorted(at, begins), len(data) - len(at)].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(ends), pa.py_buffer(data[kept])), text


def beside_space(data: np.ndarray) -> np.ndarray:
    """Bytes of characters that are white space or share their first byte with some."""
    first = OPENS_SPACE[data]
    out = first | (data <= 0x20) | (data == 0x7F)
    out[1:] |= first[:-1]
    out[2:] |= first[:-2] & (data[:-2] >= 0xE0)
    return out


def encoder(tokenizer_json: str, model: bytes, bytes_a: list[bytes], bytes_b: list[bytes]):
    """A function from texts, as bytes and offsets, to their token ids in both vocabularies; none
    for a text that either tokenizer does not give back byte by byte.

    If no token of either goes on after a space, texts are cut where a single space parts two
    words. Each distinct stretch is tokenized once, many of them joined to one text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_str(tokenizer_json)
    first.encode_special_tokens = True
    first.no_truncation()
    first.no_padding()
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    cut = not any(re.search(r"\S \S", t.decode(errors="replace")) for t in bytes_a + bytes_b)
    tables = [pa.array(t, pa.large_binary()) for t in (bytes_a, bytes_b)]

    def tokenize(parts: pa.Array, together: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """Which parts both tokenizers give back, and by vocabulary the ids and where those of each
        part begin and end; ``together`` parts are tokenized as one text."""
        firsts = np.r_[np.arange(0, len(parts), together), len(parts)]
        texts = pc.binary_join(pa.ListArray.from_arrays(firsts.astype(np.int32), parts), pa.scalar(" ", parts.type)).to_pylist()
        wanted = [b" " + t.encode() for t in texts]
        ends = np.cumsum(pc.binary_length(parts).to_numpy() + 1)
        text = np.arange(len(parts)) // together
        same, found = np.ones(len(texts), bool), []
        ids_a = [e.ids for e in first.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        for table, ids in zip(tables, (ids_a, second.encode(texts, num_threads=1))):
            until = np.r_[0, np.cumsum([len(x) for x in ids])]
            values = np.fromiter(chain.from_iterable(ids), np.int32, until[-1])
            tokens = table.take(pa.array(values))
            places = np.r_[0, np.cumsum(pc.binary_length(tokens).to_numpy())]
            given = tokens.buffers()[2].to_pybytes() if len(tokens) else b""
            same &= [given[a:b] == w for (a, b), w in zip(pairwise(places[until].tolist()), wanted)]
            # A text that is not given back moves those behind it.
            moved = places[until[:-1]] - np.r_[0, ends[firsts[1:-1] - 1]]
            stops = np.searchsorted(places, ends + moved[text])
            starts = np.r_[0, stops[:-1]]
            starts[firsts[:-1]] = until[:-1]
            found.append((values, starts, stops))
        return same[text], found

    def encode(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        parts, text = stretches(data, offsets, cut)
        coded = parts.dictionary_encode()
        distinct, codes = coded.dictionary, coded.indices.to_numpy()
        # Spaces at the ends of a text would run into the space between joined stretches.
        _, ends, inside = distinct.buffers()
        ends = np.frombuffer(ends, np.int64)[: len(distinct) + 1]
        odd = beside_space(np.frombuffer(inside, np.uint8)[: ends[-1]]) if len(distinct) else np.zeros(0, bool)
        alone = odd[ends[:-1]] | odd[ends[1:] - 1] | (not cut) if len(distinct) else odd
        same = np.zeros(len(distinct), bool)
        ids = [(np.zeros(0, np.int32), same.astype(np.int64), same.astype(np.int64)) for _ in tables]
        for together, which in ((JOINED, np.flatnonzero(~alone)), (1, None)):
            which = np.flatnonzero(~same) if which is None else which
            if not len(which):
                continue
            same[which], found = tokenize(distinct.take(pa.array(which)), together)
            for side, (values, starts, stops) in enumerate(found):
                known, begins, ends = ids[side]
                begins[which], ends[which] = starts + len(known), stops + len(known)
                ids[side] = np.r_[known, values], begins, ends
        n_texts = len(offsets) - 1
        whole = np.bincount(text, ~same[codes], n_texts) == 0
        codes, text = codes[whole[text]], text[whole[text]]
        return pa.StructArray.from_arrays([joined(*side, codes, text, n_texts) for side in ids], ["a", "b"])

    return encode


def joined(values: np.ndarray, begins: np.ndarray, ends: np.ndarray, codes: np.ndarray, text: np.ndarray, n_texts: int) -> pa.Array:
    """For each text the ids of its stretches, given by number; those of stretch i are
    ``values[begins[i]:ends[i]]``."""
    each = (ends - begins)[codes]
    shift = begins[codes] - (np.cumsum(each) - each)
    offsets = np.r_[0, np.cumsum(np.bincount(text, each, n_texts))].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values[np.repeat(shift, each) + np.arange(offsets[-1])])


class Alignment:
    """The links of some documents, given as lists of token ids with the documents' offsets and
    the number of bytes of every token of both vocabularies."""

    def __init__(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], sizes: tuple[np.ndarray, np.ndarray]):
        (self.a, self.a_offsets), (self.b, self.b_offsets) = a, b
        self.a_ends, self.b_ends = np.cumsum(sizes[0][self.a]), np.cumsum(sizes[1][self.b])
        total = int(self.a_ends[-1]) if len(self.a) else 0
        in_a, in_b = np.zeros(total + 1, bool), np.zeros(total + 1, bool)
        in_a[self.a_ends] = in_b[self.b_ends] = True
        # Between neighbouring ends of any token lies the overlap of just one pair of tokens.
        cuts = np.flatnonzero(in_a | in_b)
        cut_a, cut_b = in_a[cuts], in_b[cuts]
        self.link_a = np.cumsum(cut_a) - cut_a
        self.link_b = np.cumsum(cut_b) - cut_b
        both = cut_a & cut_b
        self.closes_a, self.closes_b = in_b[self.a_ends], in_a[self.b_ends]
        self.groups = np.r_[0, np.cumsum(both)]
        doc_ends = np.r_[0, self.a_ends][self.a_offsets]
        self.link_offsets = np.searchsorted(cuts, doc_ends, side="right")
        self.docs = np.repeat(np.arange(len(self.a_offsets) - 1), np.diff(self.link_offsets))

    def pairs(self) -> np.ndarray:
        """Both ids of each link as one number."""
        return self.a[self.link_a].astype(np.uint64) << np.uint64(32) | self.b[self.link_b].astype(np.uint64)

    def pairs_by_doc(self) -> np.ndarray:
        """The distinct pairs of each document, one document after another."""
        pairs = self.pairs()
        order = np.lexsort((pairs, self.docs))
        pairs, docs = pairs[order], self.docs[order]
        return pairs[np.r_[True, (pairs[1:] != pairs[:-1]) | (docs[1:] != docs[:-1])][: len(pairs)]]

    def group_texts(self, texts: list[str]) -> Iterator[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2``. ``texts`` has every id followed by a comma,
        then every id followed by a bar, then every id followed by a semicolon."""
        n = len(texts) // 3
        # Tokens of a lie behind those of b in earlier groups, tokens of b behind all of a up to their group.
        group_a = np.cumsum(self.closes_a) - self.closes_a
        group_b = np.cumsum(self.closes_b) - self.closes_b
        until_a, until_b = np.flatnonzero(self.closes_a) + 1, np.r_[0, np.flatnonzero(self.closes_b) + 1]
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        codes[np.arange(len(self.a)) + until_b[group_a]] = self.a + n * self.closes_a
        codes[np.arange(len(self.b)) + until_a[group_b]] = self.b + 2 * n * self.closes_b
        for begin, end in pairwise((self.a_offsets + self.b_offsets).tolist()):
            yield "".join([texts[c] for c in codes[begin:end].tolist()])[:-1]


def lists(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of an array of lists."""
    offsets = tokens.offsets.to_numpy()
    return tokens.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]


def alignments(tokens: pa.Array, sizes: tuple[np.ndarray, np.ndarray]) -> Iterator[Alignment]:
    for begin in range(0, len(tokens), CHUNK_DOCS):
        part = tokens.slice(begin, CHUNK_DOCS)
        a, b = part.flatten()
        yield Alignment(lists(a), lists(b), sizes)


def linked_pairs(tokens: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The distinct pairs of linked ids in ``tokens``. Only tokens with a common run of bytes can be
    linked, so their number is bounded by the vocabularies and not by the corpus."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, new = np.zeros(0, np.uint64), []
        for batch in batches:
            for part in alignments(batch.column(0), sizes):
                new.append(np.unique(part.pairs()))
                if sum(map(len, new)) > len(known) + MERGE_PAIRS:
                    known, new = np.unique(np.concatenate([known, *new])), []
        known = np.unique(np.concatenate([known, *new]))
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64))], names=["pair"])

    with step_settings(tokens.sparkSession):
        found = tokens.mapInArrow(distinct, "pair bigint").distinct().toArrow()
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def document_counts(tokens: DataFrame, numbers: PerfectHash, sizes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each numbered pair, how many documents hold it linked."""
    shared = tokens.sparkSession.sparkContext.broadcast(numbers)
    schema = "part int, slice int, counts array<bigint>"

    def rows(part: int, slices: list[int], counts: list[np.ndarray]) -> pa.RecordBatch:
        lists_ = pa.ListArray.from_arrays(np.arange(len(slices) + 1, dtype=np.int32) * SLICE, np.concatenate(counts))
        parts = pa.array(np.full(len(slices), part, np.int32))
        return pa.RecordBatch.from_arrays([parts, pa.array(slices, pa.int32()), lists_], names=["part", "slice", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, part = np.zeros(-(-len(shared.value.keys) // SLICE) * SLICE, np.int64), 0
        for batch in batches:
            part = batch.column(1)[0].as_py() if batch.num_rows else part
            for docs in alignments(batch.column(0), sizes):
                pairs, held = np.unique(docs.pairs_by_doc(), return_counts=True)
                counts[shared.value.numbers(pairs)] += held
        vectors = counts.reshape(-1, SLICE)
        if len(some := np.flatnonzero(vectors.any(axis=1))):
            yield rows(part // FIRST_SUM, some.tolist(), list(vectors[some]))

    def add(group: pa.Table) -> pa.Table:
        vectors = group.column("counts").combine_chunks()
        total = vectors.flatten().to_numpy().reshape(-1, SLICE).sum(axis=0)
        return pa.Table.from_batches([rows(0, [group.column("slice")[0].as_py()], [total])])

    vectors = tokens.withColumn("part", F.spark_partition_id()).mapInArrow(count, schema)
    sums = vectors.groupBy("part", "slice").applyInArrow(add, schema).groupBy("slice").applyInArrow(add, schema)
    total = np.zeros(-(-len(numbers.keys) // SLICE) * SLICE, np.int64)
    with step_settings(tokens.sparkSession):
        for row in sums.toLocalIterator():
            total[row["slice"] * SLICE : (row["slice"] + 1) * SLICE] = row["counts"]
    return total[: len(numbers.keys)]


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, without their text, with how the tokens of a byte-level tokenizer (A, of
    a space and the text) and of a SentencePiece model (B, which adds the space) match.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between places where tokens of both
    end, ``n_links`` the pairs of tokens whose bytes overlap. A pair of ids counts the documents
    that hold it linked; ``n_best`` are the links of the highest count of their A id, ``count_sum``
    adds up the counts of all links. ``groups_sha256`` digests the groups, ``a1,a2|b1;a3|b2``.

    Special tokens in a text are plain text. Null and empty texts, and those that a tokenizer
    changes, have no tokens: zeros and an empty digest. Repeated rows count each time. Input
    columns of the new names are replaced. Both files are read on the Spark driver.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(piece_file, "rb") as file:
        model = file.read()
    bytes_a, bytes_b = byte_level_tokens(tokenizer_json), piece_tokens(model)
    sizes = tuple(np.array([len(t) for t in table], np.int64) for table in (bytes_a, bytes_b))
    vocabularies = spark.sparkContext.broadcast((tokenizer_json, model, bytes_a, bytes_b))

    @F.arrow_udf(TOKENS)
    def tokens_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(*vocabularies.value)
        kind = pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))])
        for batch in batches:
            parts = [encode(*chunk) for chunk in byte_chunks(batch, CHUNK_BYTES)]
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    others = docs.select(*[column(c) for c in docs.columns if c != text_col])
    row = packed(docs, tokens=tokens_of(column(text_col).cast("string")))
    kept = F.struct(*[F.col("doc").getField(c).alias(c) for c in others.columns]) if others.columns else F.struct()
    row = stored(row.select(kept.alias("doc"), "tokens"), "aligned-tokens")

    numbers = PerfectHash(linked_pairs(row.select("tokens"), sizes))
    counts = document_counts(row.select("tokens"), numbers, sizes)
    best = np.zeros(len(bytes_a), np.int64)
    np.maximum.at(best, (numbers.keys >> np.uint64(32)).astype(np.int64), counts)
    shared = spark.sparkContext.broadcast((numbers, counts, best))

    @F.arrow_udf(RESULT)
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs, count, highest = shared.value
        texts = [f"{i}{end}" for end in ",|;" for i in range(max(map(len, sizes)))]
        for batch in batches:
            out = []
            for part in alignments(batch, sizes):
                held = count[pairs.numbers(part.pairs())]
                is_best = held == highest[part.a[part.link_a]]
                by_doc = lambda values: np.diff(np.r_[0, np.cumsum(values)][part.link_offsets])
                digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in part.group_texts(texts)]
                columns = [np.diff(part.a_offsets), np.diff(part.b_offsets), np.diff(part.groups[part.link_offsets])]
                columns += [np.diff(part.link_offsets), by_doc(is_best), by_doc(held)]
                arrays = [pa.array(c.astype(np.int64)) for c in columns] + [pa.array(digests, pa.string())]
                out.append(pa.StructArray.from_arrays(arrays, RESULT_NAMES))
            yield pa.concat_arrays(out) if out else pa.array([], RESULT_TYPE)

    result = row.select("doc", look_up("tokens").alias("found")).select("doc", "found.*")
    return stored(result.select(*unpacked(result, others.columns, *RESULT_NAMES)), "token-alignment")


RESULT_NAMES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
RESULT_TYPE = pa.struct([(n, pa.string() if n == "groups_sha256" else pa.int64()) for n in RESULT_NAMES])


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of each document in two vocabularies match, and how common the matches are."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
