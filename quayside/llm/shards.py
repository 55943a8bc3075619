"""Splitting a corpus into shards of nearly equal bytes by histogram sort.

Every row gets a 62-bit sort key: the upper 38 bits come from its text's hash, the lower 24
from its id's. So equal texts are neighbours, yet a text with very many copies can still be
cut. The boundaries between shards are found by counting the exact bytes below candidate keys
and refining only the key ranges that hold a boundary, until each is within the tolerance. Then
the rows are exchanged once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.frames import column, packed, stored, unpacked
from quayside.sources.tables import read_table

KEY_BITS, ID_BITS = 62, 24
#: Bits told apart by the first histogram and by each refinement of a range.
FIRST_BITS, NEXT_BITS = 12, 6
ROW_OVERHEAD_BYTES = 16


def row_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (none if null) and a fixed overhead per row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("long")


def sort_key(text: Column, row_id: Column) -> Column:
    by_text = F.shiftrightunsigned(F.xxhash64(text), 64 - (KEY_BITS - ID_BITS))
    by_id = F.shiftrightunsigned(F.xxhash64(F.lit("row"), row_id), 64 - ID_BITS)
    return F.shiftleft(by_text, ID_BITS).bitwiseOR(by_id)


def find_splitters(sized: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The ``shards - 1`` ascending keys at which shards begin. ``sized``: key, size.

    A boundary is settled once the bytes below it are within ``tolerance`` of a mean shard from
    its target, or when a single row or key stands between the two candidates. What comes back
    to the Spark driver is a histogram: at most 2^12 bins, then 2^6 for each open boundary.
    """
    width, step = KEY_BITS - FIRST_BITS, FIRST_BITS
    below = {0: 0}
    splitters: dict[int, int] = {}
    pending: dict[int, list[int]] = {0: list(range(1, shards))}
    part, total = sized, None
    while pending:
        bins = part.groupBy(F.shiftright("key", width).alias("bin")).agg(
            F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")
        )
        found = sorted((r["bin"], r["bytes"], r["rows"]) for r in bins.collect())
        if total is None:
            total = sum(b for _, b, _ in found)
        by_parent: dict[int, list[tuple[int, int, int]]] = {}
        for b in found:
            by_parent.setdefault(b[0] >> step, []).append(b)
        open_bins: dict[int, list[int]] = {}
        starts: dict[int, int] = {}
        for parent, targets in pending.items():
            for j in targets:
                want, start = total * j / shards, below[parent]
                splitters[j] = parent << (width + step)
                for b, size, rows in by_parent.get(parent, []):
                    end = start + size
                    if want <= end:
                        near, at = min((abs(want - start), b), (abs(end - want), b + 1))
                        splitters[j] = at << width
                        if near > tolerance * total / shards and rows > 1 and width:
                            open_bins.setdefault(b, []).append(j)
                            starts[b] = start
                        break
                    start = end
        pending, below = open_bins, starts
        if pending:
            part = sized.where(F.shiftright("key", width).isin(list(pending)))
            step = min(width, NEXT_BITS)
            width -= step
    return sorted(splitters.values())


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 40,
    tolerance: float = 0.005,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: Column | None = None,
    key: Column | None = None,
) -> DataFrame:
    """The rows of ``docs`` with ``size``, ``shard`` (0 to shards - 1) and ``slot``, the row's
    gapless place in its shard.

    Every row is placed, whatever is null. Equal rows are neighbours. Shards differ by the
    tolerance or by the size of a row at a boundary; an empty table gives an empty result, and
    with fewer rows than shards some shards stay empty. Input columns called size, shard or
    slot are replaced. ``size`` and ``key`` may be given where ``docs`` has no text.
    """
    text, row_id = column(text_col) if size is None or key is None else None, column(id_col)
    size = row_bytes(text) if size is None else size
    key = sort_key(text, row_id) if key is None else key
    keyed = packed(docs, size=size, key=key, row_id=row_id)
    splitters = find_splitters(stored(keyed.select("key", "size"), "shard-keys"), shards, tolerance)
    shard = reduce(lambda a, b: a + b, [(F.col("key") >= s).cast("int") for s in splitters], F.lit(0))
    order = ["shard", "key", "row_id"]
    placed = (
        keyed.withColumn("shard", shard)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
    )
    placed = stored(placed.drop("key", "row_id"), "shards").withColumn("part", F.shiftright("place", 33))
    # One row for each task of the exchange and shard: a few bytes a task, so it can be broadcast.
    parts = placed.groupBy("shard", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    slotted = placed.join(F.broadcast(parts), ["shard", "part"]).withColumn(
        "slot", F.col("before") + F.col("place") - F.col("first")
    )
    return slotted.select(*unpacked(slotted, docs.columns, "size", "shard", "slot"))


def document_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of 40 shards of nearly equal bytes, and which slot there, each document takes."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.col("text")
    slim = docs.select(
        "doc_id",
        row_bytes(text).alias("bytes"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        sort_key(text, F.col("doc_id")).alias("key"),
    )
    placed = shard_by_bytes(slim, size=F.col("bytes"), key=F.col("key"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
