"""A text classifier over bags of subwords.

Each run of three to six bytes inside a word, its two borders included, has a vector, found by
hashing. A passage is the mean of its subwords' vectors, and a linear softmax over two classes
scores it. Vectors and softmax are learnt together, so a misspelt or inflected word gets most of
its meaning from the subwords that it shares with words seen in learning. A text is cut into
passages of equal length, and its highest passage is its score: one insult weighs as much in a
long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm import words
from quayside.llm.gam import sigmoid

SHORTEST, LONGEST = 3, 6
PASSAGE_WORDS = 20
#: Letters, digits and all bytes beyond ASCII stand for themselves, all others for a border.
PLAIN = np.full(256, 32, np.uint8)
for _byte in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    PLAIN[_byte] = _byte


def plain_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lower-case bytes and offsets of some texts at a time, each text between two borders."""
    space, empty = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    for begin in range(0, len(texts), 500):
        part = pc.utf8_lower(pc.fill_null(texts.slice(begin, 500).cast(pa.large_string()), ""))
        for data, offsets in words.byte_chunks(pc.binary_join_element_wise(space, part, space, empty)):
            yield PLAIN[data], offsets


def subwords(data: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the places where subwords start and their buckets, of 2 ** ``bits``."""
    border = np.r_[0, np.cumsum(data == 32, dtype=np.int32)]
    code = data.astype(np.uint64)
    whole = code
    for size in range(2, LONGEST + 1):
        if len(data) < size:
            return
        code = code[: len(data) - size + 1] | whole[size - 1 :] << np.uint64(8 * (size - 1))
        if size >= SHORTEST:
            # Borders may stand at either end only.
            at = np.flatnonzero(border[size - 1 : len(data)] == border[1 : len(data) - size + 2])
            yield at, (code[at] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int32)


def passages(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts that begin at the words ``firsts``: the first word of each passage, and the first
    passage of each text and their number. A text without words has one passage."""
    each = np.maximum(-(-np.diff(firsts) // PASSAGE_WORDS), 1)
    first = np.r_[0, np.cumsum(each)]
    return np.repeat(firsts[:-1] - PASSAGE_WORDS * first[:-1], each) + PASSAGE_WORDS * np.arange(first[-1]), first


@dataclass
class SubwordModel:
    """``fit`` on texts and 0/1 labels; ``scores`` gives probabilities of 1."""

    bits: int = 18
    size: int = 4
    steps: int = 40
    #: How far each step moves all vectors together, and the weights and offsets of the classes.
    rates: tuple[float, float] = (0.2, 0.05)
    #: What mean vectors are multiplied with: one telling word among hundreds must count.
    gain: float = 100.0
    #: Occurrences that a subword is thought to have had before learning, with the usual share of ones.
    prior: float = 3.0
    own: float = 2.0
    intercept: float = 0.0
    #: Each subword's vector times the difference of the two classes' weights.
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1, np.float32))

    def fit(self, texts: pa.Array, labels: np.ndarray) -> SubwordModel:
        """Without texts of both labels, the share of ones (or a half) is every score."""
        share = (labels.sum() + 1.0) / (len(labels) + 2.0)
        self.intercept = float(np.log(share / (1 - share)))
        if len(np.unique(labels)) < 2:
            return self
        passage, word, count, gram_word, gram, first = self._bags(texts)
        n_words, n_passages, buckets = int(word.max(initial=0)) + 1, first[-1], 1 << self.bits
        text = np.repeat(np.arange(len(labels)), np.diff(first))
        total = np.bincount(passage, count * np.bincount(gram_word, minlength=n_words)[word], n_passages)
        share_of = self.gain * count / np.maximum(total, 1)[passage]

        # Vectors start from how much more often than usual their subword is in words of texts
        # labelled 1; what is common to all texts starts at nothing.
        held = np.unique(text[passage] * n_words + word)
        held = [np.bincount(held % n_words, labels[held // n_words] == y, n_words) for y in (0, 1)]
        clean, marked = (np.bincount(gram, h[gram_word], buckets) for h in held)
        usual = max(marked.sum(), 1) / max(clean.sum() + marked.sum(), 1)
        marked = np.maximum(marked - self.own, 0)
        odds = (marked + self.prior * usual) / (clean + self.prior * (1 - usual)) * (1 - usual) / usual
        vectors = np.random.default_rng(11).normal(0, 1e-3, (buckets, self.size))
        vectors[:, 0] += np.maximum(np.log(odds) - 1, 0)
        classes = np.zeros((self.size, 2))
        classes[:, 1] = 1
        bias = np.array([0.0, self.intercept])
        moves = [Momentum(vectors, self.rates[0]), Momentum(classes, self.rates[1]), Momentum(bias, self.rates[1])]
        for _ in range(self.steps):
            apart = classes[:, 1] - classes[:, 0]
            by_word = np.bincount(gram_word, (vectors @ apart)[gram], n_words)
            logit = np.bincount(passage, share_of * by_word[word], n_passages) + bias[1] - bias[0]
            highest = np.maximum.reduceat(logit, first[:-1])
            error = sigmoid(highest) - labels
            # Only the highest passage of a text is moved; equal ones share the step.
            top = logit == highest[text]
            moved = top * (error / np.bincount(text, top))[text]
            back = np.bincount(word, share_of * moved[passage], n_words)
            back = np.bincount(gram, back[gram_word], buckets)
            pull, off = back @ vectors, error.sum()
            for move, slope in zip(moves, (np.outer(back, apart), np.column_stack([-pull, pull]), np.array([-off, off]))):
                move.step(slope)
        self.weights = (self.gain * (vectors @ (classes[:, 1] - classes[:, 0]))).astype(np.float32)
        self.intercept = float(bias[1] - bias[0])
        return self

    def _bags(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Passages as counts of distinct words (passage, word, count), those as subwords (word,
        bucket), and the first passage of each text."""
        names, within, before = [], [], [np.zeros(1, np.int64)]
        for data, offsets in plain_chunks(texts):
            starts, ends, firsts = words.word_spans(data, offsets)
            lengths = np.r_[0, np.cumsum(ends - starts)].astype(np.int64)
            names.append(pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(lengths), pa.py_buffer(data[data != 32])))
            begins, first = passages(firsts)
            within.append(before[-1][-1] + np.searchsorted(begins, np.arange(len(starts)), side="right") - 1)
            before.append(before[-1][-1] + first[1:])
        coded = pa.chunked_array(names).combine_chunks().dictionary_encode()
        n = max(1, len(coded.dictionary))
        keys, count = np.unique(np.concatenate(within) * n + coded.indices.to_numpy(), return_counts=True)
        gram_word, gram, first = [], [], 0
        for data, offsets in plain_chunks(coded.dictionary):
            for at, bucket in subwords(data, self.bits):
                gram_word.append(first + np.searchsorted(offsets, at, side="right") - 1)
                gram.append(bucket)
            first += len(offsets) - 1
        return keys // n, keys % n, count, np.concatenate(gram_word), np.concatenate(gram), np.concatenate(before)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """One score per text, of its whole length; null texts score like empty ones."""
        out = [np.zeros(0)]
        for data, offsets in plain_chunks(texts):
            starts, _, firsts = words.word_spans(data, offsets)
            begins, first = passages(firsts)
            # A passage reaches from the border before its first word to that of the next one.
            places = np.r_[starts - 1, len(data)][np.r_[begins, len(starts)]]
            total, n = np.zeros(len(begins)), np.zeros(len(begins))
            if len(self.weights) > 1:
                for at, bucket in subwords(data, self.bits):
                    place = np.searchsorted(at, places)
                    total += np.diff(np.r_[0, np.cumsum(self.weights[bucket], dtype=float)][place])
                    n += np.diff(place)
            out.append(sigmoid(self.intercept + np.maximum.reduceat(total / np.maximum(n, 1), first[:-1])))
        return np.concatenate(out)


class Momentum:
    """Steps of a given length down the mean of the latest slopes, for ``values`` changed in place."""

    def __init__(self, values: np.ndarray, rate: float):
        self.values, self.rate, self.count = values, rate, 0
        self.mean, self.square = np.zeros_like(values), 0.0

    def step(self, slope: np.ndarray) -> None:
        self.count += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.02 * (float(np.square(slope).sum()) - self.square)
        length = np.sqrt(self.square / (1 - 0.98**self.count)) + 1e-12
        self.values -= self.rate / length * self.mean
