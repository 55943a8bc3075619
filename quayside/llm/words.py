"""Words and rolling hashes of many texts at once, on the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step of a task works on at once; a longer text is a step of its own.
CHUNK_BYTES = 1 << 20

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: A random number for each byte, and the odd base of the polynomial hash modulo 2^64.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
BASE = 0x5851F42D4C957F2D


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """The first ``size`` powers of the base or of its inverse modulo 2^64."""
    base = pow(BASE, -1, 1 << 64) if inverse else BASE
    factors = np.ones(size, np.uint64)
    done = 1
    while done < size:  # doubling: each step multiplies all known powers by the next one
        more = min(done, size - done)
        np.multiply(factors[:more], np.uint64(pow(base, done, 1 << 64)), out=factors[done : done + more])
        done += more
    return factors


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def byte_chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of runs of whole texts, in order; text i of a run is
    ``bytes[offsets[i]:offsets[i + 1]]``. Null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial sums, one more than there are bytes; see ``span_hashes``."""
    values = BYTE_VALUES[LOWER] if lower else BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SEPARATOR
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each text (and in all).
    ``separator`` tells for each byte whether it parts words."""
    inside = np.r_[~separator[data], False]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.r_[False, inside[:-1]]
    starts = np.flatnonzero(inside & (cut | ~before))
    ends = np.flatnonzero(before & (cut | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def sums_by_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of values over the ranges between neighbouring ``firsts``."""
    return np.diff(np.r_[0, np.cumsum(values)][firsts])
