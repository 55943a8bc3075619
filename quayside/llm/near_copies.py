"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles. In each of several independent trees it follows
a path of two minwise shingles: two documents of similarity s take the same step with probability s.
With 16 trees, a pair at the threshold of 0.75 parts in every tree once in half a million times.
Nodes with few documents are compared exhaustively, on full sets. Those of larger nodes follow each
of their rarest shingles instead: linked documents always share one of these, so none part there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm import words
from quayside.llm.components import connected_components
from quayside.llm.frames import stored
from quayside.sources.tables import read_table

SHINGLE_WORDS = 5
#: Two sets are linked if they share this percentage of their union.
LINK_PERCENT = 75
TREES = 16
#: Documents and shingles of a node that is compared exhaustively.
NODE_DOCS, NODE_SHINGLES = 2000, 1_000_000

_random = np.random.default_rng(11)
PLACES = _random.integers(1, 1 << 63, SHINGLE_WORDS + 1, np.uint64) | np.uint64(1)
ORDERS = _random.integers(1, 1 << 63, 2 * TREES, np.uint64) | np.uint64(1)
SET_TYPE = T.StructType().add("n", "long").add("one", "long").add("two", "long").add("least", T.ArrayType(T.LongType()))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, and the first place of each text's.

    A text of fewer than five words has one shingle, the whole; one without words has none."""
    starts, ends, firsts = words.word_spans(data, offsets)
    hashes = words.span_hashes(words.prefix_hashes(data, lower=True), starts, ends)
    count = np.diff(firsts)
    padded = np.r_[hashes, np.zeros(SHINGLE_WORDS, np.uint64)]
    text = np.repeat(np.arange(len(count)), count)
    left = firsts[1:][text] - np.arange(len(hashes))  # words from here to the end of the text
    shingles = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles += np.where(left > k, padded[k : k + len(hashes)], 0).astype(np.uint64) * PLACES[k]
    full = left >= SHINGLE_WORDS
    whole = (count[text] < SHINGLE_WORDS) & (np.arange(len(hashes)) == firsts[:-1][text])
    shingles += np.where(full, 0, left).astype(np.uint64) * PLACES[-1]
    use = full | whole
    shingles, text = words.mix(shingles[use]), text[use]
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(count) + 1))


@F.arrow_udf(SET_TYPE)
def set_marks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size of each text's set, a 128-bit digest of it, and its least shingle in each random order."""
    for batch in batches:
        parts = []
        for chunk in words.byte_chunks(batch):
            shingles, firsts = shingle_sets(*chunk)
            size = np.diff(firsts)
            some = np.flatnonzero(size)
            least = np.zeros((len(size), len(ORDERS)), np.uint64)
            digests = np.zeros((2, len(size)), np.uint64)
            if len(some):
                at = firsts[some]
                for k, order in enumerate(ORDERS):
                    least[some, k] = np.minimum.reduceat(shingles * order, at)
                for k, order in enumerate(ORDERS[:2]):
                    digests[k, some] = np.add.reduceat(words.mix(shingles ^ order), at)
            parts.append((size, digests[0], digests[1], least))
        if not parts:
            parts = [(np.zeros(0, np.int64), *np.zeros((2, 0), np.uint64), np.zeros((0, len(ORDERS)), np.uint64))]
        size, one, two, least = (np.concatenate(p) for p in zip(*parts))
        lists = pa.ListArray.from_arrays(
            np.arange(len(size) + 1, dtype=np.int32) * len(ORDERS), pa.array(least.ravel().view(np.int64))
        )
        columns = [pa.array(size.astype(np.int64)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), lists]
        yield pa.StructArray.from_arrays(columns, ["n", "one", "two", "least"])


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingle_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct shingles of each text."""
    for batch in batches:
        lists = [pa.array([], pa.list_(pa.int64()))]
        for chunk in words.byte_chunks(batch):
            shingles, firsts = shingle_sets(*chunk)
            lists.append(pa.ListArray.from_arrays(firsts.astype(np.int32), pa.array(shingles.view(np.int64))))
        yield pa.concat_arrays(lists)


def by_size(members: DataFrame, useful: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Splits ``members`` (node, doc_id, n) into those of nodes to be compared exhaustively and
    those of larger ones. Nodes of one document are dropped, as are those for which the
    aggregate ``useful`` is false."""
    sizes = members.groupBy("node").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum("n").alias("shingles"),
        F.try_sum(F.shiftright(F.xxhash64("doc_id"), 12)).alias("who"),
        (F.lit(True) if useful is None else useful).alias("useful"),
    )
    small = (F.col("docs") <= NODE_DOCS) & (F.col("shingles") <= NODE_SHINGLES) | (F.col("docs") == 2)
    sizes = stored(sizes.where("docs > 1 AND useful").withColumn("small", small), "nodes")
    # The same documents often meet in several nodes; comparing them once is enough.
    once = sizes.where("small").groupBy("docs", "shingles", "who").agg(F.min("node").alias("node"))
    leaves = members.join(once.select("node"), "node", "left_semi").select("node", "doc_id", "n")
    return leaves, members.join(sizes.where("NOT small").select("node"), "node", "left_semi")


def part_count(docs: Column, shingles: Column) -> Column:
    """Parts to cut documents into, so that two parts make a node of the exhaustive size."""
    return F.greatest(F.ceil(docs * 2 / NODE_DOCS), F.ceil(shingles * 2 / NODE_SHINGLES), F.lit(1))


def rare_nodes(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Nodes (node, doc_id, n) in which any two linked documents of ``texts`` (doc_id, text) meet,
    unless ``components`` (node, component) already holds them together.

    With the shingles of all sets in one order, two sets that share k have their first common one
    before the last k - 1 of each. Linked sets share 75% of the larger set at least, and 6/7 of the
    smaller. The order is from rare to frequent, so text that many documents share makes no node
    unless it alone can link them.
    """
    # Rows may share an id; each different text has its own order.
    texts = texts.withColumn("copy", F.xxhash64("text")).dropDuplicates(["doc_id", "copy"])
    sets = texts.select("doc_id", "copy", shingle_lists(F.col("text")).alias("all"))
    sets = stored(sets.select("doc_id", "copy", F.size("all").alias("n"), F.explode("all").alias("node")), "shingles")
    shared = sets.groupBy("node").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    frequent_first = Window.partitionBy("doc_id", "copy").orderBy(F.desc("docs"), F.desc("node"))
    placed = sets.join(shared, "node").withColumn("place", F.row_number().over(frequent_first))
    rare = placed.where(100 * F.col("place") >= LINK_PERCENT * F.col("n"))
    smaller = (100 + LINK_PERCENT) * F.col("place") >= 2 * LINK_PERCENT * F.col("n")
    members = rare.groupBy("node", "doc_id").agg(F.max("n").cast("long").alias("n"), F.max(smaller).alias("smaller"))
    members = members.join(components.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
    members = stored(members.withColumn("component", F.coalesce("component", "doc_id")), "rare-shingles")
    leaves, large = by_size(members, F.max("smaller") & (F.min("component") < F.max("component")))
    return leaves.union(crossed_blocks(large))


def crossed_blocks(members: DataFrame) -> DataFrame:
    """Cuts nodes into blocks in which any two documents of different components meet. Those of
    the node's largest component need not meet each other."""
    groups = members.groupBy("node", "component").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("s"))
    sizes = groups.groupBy("node").agg(F.max(F.struct("docs", "s", "component")).alias("top"), F.sum("docs").alias("docs"), F.sum("s").alias("s"))
    sizes = sizes.select(
        "node",
        F.col("top.component").alias("largest"),
        part_count(F.col("top.docs"), F.col("top.s")).alias("heads"),
        part_count(F.col("docs") - F.col("top.docs"), F.col("s") - F.col("top.s")).alias("tails"),
    )
    inside, spread = F.col("component") == F.col("largest"), F.xxhash64("doc_id")
    part = F.when(inside, F.pmod(spread, F.col("heads"))).otherwise(F.col("heads") + F.pmod(spread, F.col("tails")))
    others = F.sequence(F.when(inside, F.col("heads")).otherwise(0), F.col("heads") + F.col("tails") - 1)
    met = members.join(sizes, "node").withColumn("part", part).withColumn("other", F.explode(others)).where("part != other")
    return met.select(F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other")).alias("node"), "doc_id", "n")


def alike_blocks(members: DataFrame) -> DataFrame:
    """Cuts nodes into blocks that share the node's first member. Comparing these joins most groups
    of nearly equal documents at little cost; links between blocks may be missing."""
    sizes = members.groupBy("node").agg(F.min(F.struct("doc_id", "n")).alias("first"), F.count(F.lit(1)).alias("docs"), F.sum("n").alias("s"))
    sizes = sizes.where("docs > 1").withColumn("parts", part_count(F.col("docs"), F.col("s")))
    block = lambda part: F.xxhash64("node", part.cast("long")).alias("node")
    spread = members.join(sizes, "node").where("doc_id != first.doc_id")
    spread = spread.select(block(F.pmod(F.xxhash64("doc_id"), F.col("parts"))), "doc_id", "n")
    common = sizes.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return spread.union(common.select(block(F.col("part")), "first.doc_id", "first.n"))


def linked(ids: np.ndarray, shingles: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold the documents of a node together: each document that has any with the
    smallest id of its component. Intersections are exact counts over the full sets."""
    m, sizes = len(ids), np.diff(firsts)
    doc = np.repeat(np.arange(m), sizes)
    order = np.argsort(shingles, kind="stable")
    value = shingles[order]
    new = np.r_[True, value[1:] != value[:-1]][: len(value)]
    row = np.cumsum(new) - 1
    shared = np.bincount(row)[row] > 1 if len(row) else np.zeros(0, bool)
    row, doc = row[shared], doc[order][shared]
    row = np.cumsum(np.r_[0, row[1:] != row[:-1]]) if len(row) else row
    common = np.zeros((m, m), np.float32)
    step = max(1, 4_000_000 // m)
    for a in range(0, int(row[-1]) + 1 if len(row) else 0, step):
        i, j = np.searchsorted(row, [a, a + step])
        held = np.zeros((min(step, int(row[-1]) + 1 - a), m), np.float32)
        held[row[i:j] - a, doc[i:j]] = 1
        common += held.T @ held
    common = common.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - common
    link = (100 * common >= LINK_PERCENT * union) & (union > 0)
    label = np.arange(m)
    by_id = np.argsort(ids, kind="stable")
    rank = np.empty(m, np.int64)
    rank[by_id] = label
    while True:
        lower = np.minimum(rank, np.where(link, rank[None, :], m).min(axis=1))
        if (lower == rank).all():
            break
        rank = lower
    to = ids[by_id][rank]
    tied = to != ids
    return ids[tied], to[tied]


def compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each node; rows (node, doc_id, text) come sorted by node."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        nodes = table["node"].to_numpy()
        if not len(nodes):
            continue
        last = int(np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])[-1])
        yield from node_links(table.slice(0, last))
        rest = table.slice(last)
    if rest is not None:
        yield from node_links(rest)


def node_links(table: pa.Table) -> Iterator[pa.RecordBatch]:
    nodes, ids = table["node"].to_numpy(), table["doc_id"].to_numpy()
    starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]][: len(nodes)])
    texts = table["text"].combine_chunks() if len(nodes) else None
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for a, b in zip(starts, np.r_[starts[1:], len(nodes)]):
        sets = [shingle_sets(*chunk) for chunk in words.byte_chunks(texts.slice(a, b - a))]
        sizes = np.concatenate([np.diff(firsts) for _, firsts in sets])
        found.append(linked(ids[a:b], np.concatenate([s for s, _ in sets]), np.r_[0, np.cumsum(sizes)]))
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(f)) for f in zip(*found)], ["a", "b"])


def links_within(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between the documents of each node (node, doc_id)."""
    texts = nodes.select("node", "doc_id").join(docs.select("doc_id", "text"), "doc_id")
    texts = texts.select("node", "doc_id", "text").repartition("node").sortWithinPartitions("node")
    return texts.mapInArrow(compare_nodes, "a bigint, b bigint")


def near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Documents are linked if their shingle sets have a similarity of at least 0.75;
    ``component_id`` is the smallest id that links lead to. Texts without words, and null ones,
    have no links. Equal sets are compared once; repeated rows share their component.
    """
    marked = docs.select("doc_id", set_marks(F.col("text")).alias("set"))
    marked = stored(marked.select("doc_id", "set.*"), "shingle-sets")
    alike = marked.where("n > 0").groupBy("one", "two").agg(F.min("doc_id").alias("first_id"))
    alike = stored(alike, "equal-sets")
    firsts = alike.select(F.col("first_id").alias("doc_id"))
    sets = marked.where("n > 0").select("doc_id", "n", "least").join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    roots = [F.xxhash64(F.lit(t), F.col("least")[2 * t], F.col("least")[2 * t + 1]) for t in range(TREES)]
    members = stored(sets.select(F.explode(F.array(*roots)).alias("node"), "doc_id", "n"), "branches")
    leaves, large = by_size(members)
    crowd = stored(large.groupBy("doc_id").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.max("n").alias("n")), "crowd")
    if crowd.isEmpty():
        components = connected_components(links_within(leaves, docs))
    else:
        # Two of its large nodes are enough to tie a document to its nearly equal ones.
        tied = crowd.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("node"), "doc_id", "n")
        near = connected_components(links_within(leaves.union(alike_blocks(tied)), docs))
        texts = docs.select("doc_id", "text").join(crowd, "doc_id", "left_semi")
        more = links_within(rare_nodes(texts, near), docs)
        components = connected_components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    placed = marked.join(alike, ["one", "two"], "left").join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return placed.select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which one of each stays."""
    return near_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
