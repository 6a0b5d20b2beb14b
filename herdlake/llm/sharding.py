"""Deal a corpus into shards along a Hilbert curve through its metadata.

Size, language and source are cut into ranges, which makes each document a cell
of a grid. Sorted by the place of its cell on a Hilbert curve, the corpus is cut
into runs. Neighbours on the curve are neighbours in every dimension, so each
shard spans few values of each, and readers skip shards by their minimum and maximum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlake.operators.partitioning import materialize

LOW_BITS = 33  # of monotonically_increasing_id(): the row within its partition


def as_number(column: Column) -> Column:
    """A long that sorts as the first seven bytes of a string do."""
    start = F.rpad(F.hex(F.substring(column.cast("binary"), 1, 7)), 14, "0")
    return F.coalesce(F.conv(start, 16, 10).cast("long"), F.lit(-1))


def with_order(docs: DataFrame, column: str, into: str) -> DataFrame:
    """Add a long that sorts as the whole values of a column do; null for null.

    Only the distinct values are sorted, and each is numbered by its partition and place there.
    """
    values = docs.select(F.col(column).alias("_value")).where("_value is not null").distinct()
    values = values.repartitionByRange("_value").sortWithinPartitions("_value")
    values = materialize(values.withColumn(into, F.monotonically_increasing_id()), "value-order")
    return docs.drop(into).join(values, F.col(column) == F.col("_value"), "left").drop("_value")


def alike(docs: DataFrame, copies: list[str], columns: list[str]) -> DataFrame:
    """Give rows that agree in ``copies`` the least value of each of ``columns``, so that they lie together on the curve.

    Only groups of several rows are joined back; their values are combined before the shuffle.
    """
    least = docs.groupBy(*copies).agg(F.count("*").alias("_n"), *(F.min(c).alias(f"_{c}") for c in columns)).where("_n > 1")
    rows = docs.join(least, copies, "left")
    rows = rows.withColumns({c: F.when(F.col("_n").isNull(), F.col(c)).otherwise(F.col(f"_{c}")) for c in columns})
    return rows.drop("_n", *(f"_{c}" for c in columns))


def curve(spark, dims: int, bits: int) -> DataFrame:
    """``place`` on the Hilbert curve of every ``cell``, whose number holds ``bits`` bits of each dimension.

    Top bit by top bit, the lower bits of the axes are inverted or exchanged so that the curve
    continues from cell to cell; a Gray code then orders the corners. The table has one row per cell.
    """
    axes = [F.shiftright("cell", bits * (dims - 1 - d)).bitwiseAND(F.lit((1 << bits) - 1)).alias(f"x{d}") for d in range(dims)]
    cells = spark.range(1 << bits * dims).withColumnRenamed("id", "cell").select("cell", *axes)
    x = [F.col(f"x{d}") for d in range(dims)]
    for bit in range(bits - 1, 0, -1):
        low = F.lit((1 << bit) - 1)
        for d in range(dims):
            is_set = F.shiftright(x[d], bit).bitwiseAND(F.lit(1)) == 1
            swapped = x[0].bitwiseXOR(x[d]).bitwiseAND(low)
            first = x[0].bitwiseXOR(F.when(is_set, low).otherwise(swapped))
            changed = {"x0": first} | ({f"x{d}": F.when(is_set, x[d]).otherwise(x[d].bitwiseXOR(swapped))} if d else {})
            cells = cells.withColumns(changed)
    for d in range(1, dims):
        cells = cells.withColumn(f"x{d}", x[d].bitwiseXOR(x[d - 1]))
    turns = [
        F.when(F.shiftright(x[-1], bit).bitwiseAND(F.lit(1)) == 1, F.lit((1 << bit) - 1)).otherwise(0) for bit in range(1, bits)
    ]
    cells = cells.withColumn("turn", reduce(Column.bitwiseXOR, turns, F.lit(0)))
    cells = cells.withColumns({f"x{d}": x[d].bitwiseXOR(F.col("turn")) for d in range(dims)})
    woven = [
        F.shiftleft(F.shiftright(x[d], bit).bitwiseAND(F.lit(1)), bit * dims + dims - 1 - d) for d in range(dims) for bit in range(bits)
    ]
    return cells.select("cell", reduce(Column.bitwiseOR, woven).alias("place"))


def shard(docs: DataFrame, dimensions: dict[str, Column], shards: int, tie: list[Column], bits: int = 4) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard) to every row.

    ``dimensions`` are names and numeric columns to cluster by. Each is cut at its
    quantiles into 2 to the power of ``bits`` ranges; null is the lowest. ``tie`` orders rows of one cell, so it
    should tell rows apart: then the range partitioning can split any hot cell. The row counts of
    shards differ by one at most, and copies that tie in all but the last column lie next to each other. Rows should be narrow, as they
    are sorted and stored once. Columns already named like the new ones are replaced.
    """
    spark, names = docs.sparkSession, list(dimensions)
    docs = docs.drop("shard", "slot")
    rows = docs.select(F.struct("*").alias("row"), *(F.coalesce(c, F.lit(-1)).alias(f"_{n}") for n, c in dimensions.items()))
    shares = F.lit([n / (1 << bits) for n in range(1, 1 << bits)])
    cuts = rows.agg(*(F.approx_percentile(f"_{n}", shares, F.lit(10_000)).alias(n) for n in names)).first()
    ranges = [
        reduce(Column.__add__, [(F.col(f"_{n}") > cut).cast("long") for cut in sorted(cuts[n] or [])], F.lit(0)) for n in names
    ]
    cell = reduce(lambda a, b: F.shiftleft(a, bits) + b, ranges)
    placed = rows.withColumn("cell", cell).join(F.broadcast(curve(spark, len(names), bits)), "cell")

    keys = [F.col("_place"), *tie]
    placed = placed.select("row.*", F.col("place").alias("_place")).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_place")
    placed = materialize(placed.withColumn("_at", F.monotonically_increasing_id()), "curve-order")

    part = F.shiftright("_at", LOW_BITS).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(part).agg(F.count("*").alias("n"))  # one row per partition
    parts = parts.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    total = placed.count()
    rank = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << LOW_BITS) - 1))
    numbered = placed.withColumn("_part", part).join(F.broadcast(parts), "_part").withColumn("_rank", rank)
    numbered = numbered.withColumn("shard", F.expr(f"cast(((_rank + 1) * {shards} - 1) div {max(total, 1)} as int)"))
    slot = F.expr(f"_rank - (shard * {total}L) div {shards}")
    return numbered.withColumn("slot", slot).drop("_part", "_before", "_at", "_rank")
