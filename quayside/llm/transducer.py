"""A byte-pair vocabulary compiled to finite-state tables that count tokens.

Merging is local: a split of a text into pieces is the tokenizer's own exactly if every piece may
follow the one before it. So the vocabulary compiles to two tables. The first is a trie that
recognises pieces. The second says, for what a piece looks like from its right end and the next
from its left end, whether some merge across the boundary would have come first. At each
character exactly one piece can end; the state is the last piece at each of the latest places,
and each move adds the piece's number of tokens.

A space after another character and a character outside the vocabulary always start afresh.
Texts are therefore cut there, all parts move ahead together, and a running sum joins them.
Parts beyond ``PART_CHARS`` are cut anywhere: each cut starts some characters early, and is kept
if both sides arrive at the same state there; otherwise that part runs in one piece.
"""

from __future__ import annotations

import bisect
import math

import numpy as np

SPACE = "▁"
PART_CHARS, EARLY_CHARS = 4096, 256


def last_merge(piece: str, scores: dict[str, float]) -> tuple[str, str] | None:
    """The two parts that merge last when ``piece`` is tokenized, None if it is no token of its
    own text. The adjacent pair of the best score merges first, the leftmost on a tie."""
    parts, last = list(piece), None
    while len(parts) > 1:
        pairs = [(-scores.get(a + b, -math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        cost, i = min(pairs)
        if cost == math.inf:
            return None
        last = (parts[i], parts[i + 1])
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return last


class Tables:
    """``scores``: piece to merge score, higher merges first."""

    def __init__(self, scores: dict[str, float]):
        if any(SPACE in p.lstrip(SPACE) for p in scores):
            raise ValueError("pieces with a space after another character are not supported")
        chars = sorted({c for p in scores for c in p})
        merges = {p: last_merge(p, scores) for p in scores}
        pieces = chars + [p for p in scores if len(p) > 1 and merges[p]]
        self.char_class = np.zeros(0x110000, np.int32)
        self.char_class[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        #: Tokens of each piece: one, or a character's bytes if only longer pieces hold it.
        self.cost = np.array([0] + [1 if p in scores else len(p.encode()) for p in pieces], np.int32)
        self.longest = max(map(len, pieces), default=1)
        self._link(pieces, scores, merges)
        self._trie(pieces, {c: i + 1 for i, c in enumerate(chars)})

    def _link(self, pieces: list[str], scores: dict[str, float], merges: dict) -> None:
        """Classes of pieces by their right and left ends, and which may stand together."""
        ranks = {p: -s for p, s in scores.items()}
        splits = [(p[:i], p[i:], ranks[p]) for p in scores for i in range(1, len(p)) if p[:i] in ranks and p[i:] in ranks]
        as_left: dict[str, list[float]] = {}
        as_right: dict[str, list[float]] = {}
        for a, b, rank in splits:
            as_left.setdefault(a, []).append(rank)
            as_right.setdefault(b, []).append(rank)
        for known in (*as_left.values(), *as_right.values()):
            known.sort()

        def ends(side: int, known: dict[str, list[float]], cut) -> tuple[np.ndarray, dict[str, list[tuple[int, int]]]]:
            """Class of each piece: its parts at one end, with how many of their merges can come
            before the part is used up. Also, by part, the classes that show it."""
            numbers: dict[tuple, int] = {(): 0}
            classes = [0]
            for piece in pieces:
                shown, part, limit = [], piece, math.inf
                while part is not None:
                    if n := cut(known.get(part, []), limit):
                        shown.append((part, n))
                    merge = merges.get(part)
                    limit = min(limit, ranks[part]) if merge else limit
                    part = merge[side] if merge else None
                classes.append(numbers.setdefault(tuple(shown), len(numbers)))
            by_part: dict[str, list[tuple[int, int]]] = {}
            for shown, number in numbers.items():
                for part, n in shown:
                    by_part.setdefault(part, []).append((n, number))
            return np.array(classes, np.int32), by_part

        self.right_end, rights = ends(1, as_left, bisect.bisect_left)
        self.left_end, lefts = ends(0, as_right, bisect.bisect_right)
        allowed = np.ones((self.right_end.max() + 1, self.left_end.max() + 1), bool)
        for a, b, rank in splits:
            before = [c for n, c in rights.get(a, ()) if n > bisect.bisect_left(as_left[a], rank)]
            after = [c for n, c in lefts.get(b, ()) if n > bisect.bisect_left(as_right[b], rank)]
            if before and after:
                allowed[np.ix_(before, after)] = False
        # Ends that allow the same neighbours are one class: the table then fits a CPU cache.
        for axis, classes in ((0, "right_end"), (1, "left_end")):
            weights = np.random.default_rng(0).integers(1, 1 << 40, allowed.shape[1 - axis])
            sums = np.array([weights[row].sum() for row in (allowed if axis == 0 else allowed.T)])
            _, first, merged = np.unique(sums, return_index=True, return_inverse=True)
            allowed = np.take(allowed, first, axis)
            setattr(self, classes, merged[getattr(self, classes)].astype(np.int32))
        self.allowed = np.packbits(allowed, axis=1, bitorder="little")

    def _trie(self, pieces: list[str], classes: dict[str, int]) -> None:
        """The trie as a hash table from (node, character class) to the child node."""
        nodes = {"": 0}
        edges = []
        for p in pieces:
            for n in range(1, len(p) + 1):
                if p[:n] not in nodes:
                    nodes[p[:n]] = len(nodes)
                    edges.append((nodes[p[: n - 1]] << 32 | classes[p[n - 1]], nodes[p[:n]]))
        self.piece = np.zeros(len(nodes), np.int32)
        self.piece[[nodes[p] for p in pieces]] = np.arange(1, len(pieces) + 1)
        self.bits = max(4, (8 * len(edges)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.children = np.zeros(1 << self.bits, np.int32)
        left = np.array(edges, np.int64).reshape(-1, 2)
        slots = self._slot(left[:, 0])
        while len(left):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = left[free, 0]
            placed = self.keys[slots] == left[:, 0]
            self.children[slots[placed]] = left[placed, 1]
            left, slots = left[~placed], (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def child(self, nodes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """The child of each node for a character class, 0 if there is none."""
        keys = nodes.astype(np.int64) << 32 | kinds
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.children[slots], 0)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_]]
            out[open_] = np.where(found == keys[open_], self.children[slots[open_]], 0)
            open_ = open_[(found != keys[open_]) & (found >= 0)]
        return out


HIGHEST = np.array([0] + [n.bit_length() - 1 for n in range(1, 1 << 17)], np.int8)


def run(tables: Tables, chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of ``chars`` (character classes), the right end class of the piece that ends
    there and the tokens since its part began; parts are given by starts and sizes."""
    n, longest = len(chars), tables.longest
    ending = np.zeros(n, np.int32)  # bit L - 1: a piece of length L ends here
    pieces = np.empty((longest, n), np.int32)
    at = np.flatnonzero(chars)
    node = chars[at]  # the first nodes are the characters, numbered like their classes
    for length in range(1, longest + 1):
        end = at + (length - 1)
        if length > 1:
            inside = end < n
            at, end, node = at[inside], end[inside], node[inside]
            node = tables.child(node, chars[end])
            found = node > 0
            at, end, node = at[found], end[found], node[found]
        piece = tables.piece[node]
        whole = piece > 0
        pieces[length - 1, end[whole]] = piece[whole]
        ending[end[whole]] |= 1 << (length - 1)
        if not len(at):
            break
    last, count = np.zeros(n, np.int32), np.zeros(n, np.int64)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    for k in range(int(sizes[0]) if len(sizes) else 0):
        place = starts[: np.searchsorted(-sizes, -k, side="left")] + k
        open_ends = ending[place] & ((2 << k) - 1 if k < longest else -1)
        while len(place):
            back = HIGHEST[open_ends].astype(np.int64)
            piece = pieces[back, place]
            before = np.maximum(place - back - 1, 0)
            first = back == k
            left = tables.left_end[piece]
            passes = first | (tables.allowed[last[before], left >> 3] >> (left & 7) & 1 > 0)
            done, p = place[passes], piece[passes]
            last[done] = tables.right_end[p]
            count[done] = tables.cost[p] + np.where(first, 0, count[before])[passes]
            fails = ~passes
            place, open_ends = place[fails], open_ends[fails] ^ (1 << back[fails])
    return last, count


def count_tokens(tables: Tables, texts: list[str]) -> np.ndarray:
    """Tokens of each text; a space is put before each that is not empty."""
    joined = "\0".join([SPACE + t.replace(" ", SPACE) if t else "" for t in texts]) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t) + bool(t) + 1 for t in texts], np.int64)
    ends = np.cumsum(sizes)
    chars = tables.char_class[codes]
    chars[ends - 1] = 0
    tokens = np.where(chars == 0, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), 0)
    tokens[ends - 1] = 0
    space = chars == tables.char_class[ord(SPACE)]
    known = chars > 0
    fresh = known & np.r_[True, (space[1:] & ~space[:-1]) | ~known[:-1]]
    starts = np.flatnonzero(fresh)
    stops = np.flatnonzero(known & np.r_[fresh[1:] | ~known[1:], True]) + 1
    long = stops - starts > PART_CHARS
    for a, b in zip(starts[long], stops[long]):
        tokens[b - 1] = count_long(tables, chars[a:b])
    starts, stops = starts[~long], stops[~long]
    _, count = run(tables, chars, starts, stops - starts)
    tokens[stops - 1] = count[stops - 1]
    return np.diff(np.r_[0, np.cumsum(tokens)[ends - 1]])


def count_long(tables: Tables, chars: np.ndarray) -> int:
    """Tokens of one long part from those of its cuts, which all run together."""
    cuts = np.arange(0, len(chars), PART_CHARS)
    begins = np.maximum(cuts - EARLY_CHARS, 0)
    stops = np.minimum(cuts + PART_CHARS, len(chars))
    pieces = [np.r_[chars[a:b], 0] for a, b in zip(begins, stops)]
    sizes = stops - begins
    starts = np.cumsum(np.r_[0, sizes[:-1] + 1])
    last, count = run(tables, np.concatenate(pieces), starts, sizes)
    meets, ends = (starts + cuts - begins)[1:], (starts + sizes)[:-1]
    window = np.arange(-tables.longest, 0)
    here, there = meets[:, None] + window, ends[:, None] + window
    level = lambda at: count[at] - count[at[:, -1:]]
    if (last[here] == last[there]).all() and (level(here) == level(there)).all():
        return int(count[starts + sizes - 1].sum() - count[meets - 1].sum())
    _, count = run(tables, chars, np.array([0]), np.array([len(chars)]))
    return int(count[-1])
