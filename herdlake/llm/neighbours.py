"""Nearest vectors by inner product, found along shifted Hilbert curves.

Vectors are projected to few dimensions and sorted by their place on several
Hilbert curves, each with its own projection and shift. Neighbours on a curve are likely
neighbours in space: a window around each query gives it candidates, and the
curves' candidates are merged and ranked by the original vectors. Their scores then
show which runs of the first curve could still hold something nearer, by the
run's centre and radius. Only those are searched in full, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdlake.operators.partitioning import materialize

DIMS, DEPTH = 8, 4  # dimensions of a curve, and bits of each
FOUND = "query_id long, vec_id long, score double"
RUN = "first long, ids binary, vectors binary, centre array<double>, radius double, least double"
PARTS = 64  # over which pairs of runs are spread


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates below 2 ** bits.

    From the top bit down, lower bits of the axes are inverted or exchanged so that the
    curve goes on from cell to cell; a Gray code orders the corners of each cell.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            is_set = axis >> bit & 1 == 1
            swapped = np.where(is_set, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(is_set, low, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(1, bits):
        turn ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def curve_places(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Places on one of the curves: a random projection, shifted by a random part of a cell."""
    random = np.random.default_rng(curve)
    axes = np.linalg.qr(random.normal(size=(vectors.shape[1], min(DIMS, vectors.shape[1]))))[0]
    near = vectors @ axes
    # Lengths are brought to a common scale first, as directions decide inner products.
    near *= np.sqrt(vectors.shape[1]) / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    cells = np.floor((near + 2) * (1 << DEPTH) / 4 + random.uniform(-0.5, 0.5, near.shape[1]))
    return hilbert(np.clip(cells, 0, (1 << DEPTH) - 1), DEPTH)


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors stored as binary doubles."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<f8").reshape(len(rows), -1)


def best(query: np.ndarray, own: int, vectors: np.ndarray, ids: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k nearest, ties to the smaller id. ``rough`` scores may be off in their last digits."""
    rough = np.where(ids == own, -np.inf, rough)
    least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
    near = np.flatnonzero((rough >= least - 1e-9 * max(1.0, abs(least) if np.isfinite(least) else 1.0)) & (ids != own))
    scores = (vectors[near] * query).sum(axis=1)  # summed in one order, so that equal vectors score alike
    order = np.lexsort((ids[near], -scores))[:k]
    return ids[near][order], scores[order]


def batch_of(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    queries = np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)
    ids, scores = (np.concatenate([f[n] for f in found]) if found else np.zeros(0) for n in (1, 2))
    return pa.RecordBatch.from_arrays([pa.array(queries), pa.array(ids.astype(np.int64)), pa.array(scores)], ["query_id", "vec_id", "score"])


def clean(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``vec_id`` and ``v`` of usable vectors: of the commonest size, finite, not all zero; one per id."""
    v = F.col(vector).cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = rows.select(F.col(key).cast("long").alias("vec_id"), v.alias("v")).where(usable & F.col("vec_id").isNotNull())
    size = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("v") == (size["size"] if size else 0)).groupBy("vec_id").agg(F.min("v").alias("v"))


def along_curves(rows: DataFrame, curves: int) -> DataFrame:
    """Each vector once per curve, with its place, as binary doubles."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch["v"].flatten().to_numpy().reshape(batch.num_rows, -1)
            data = pa.array([v.tobytes() for v in vectors], pa.binary())
            for curve in range(curves):
                places = pa.array(curve_places(vectors, curve))
                curve_column = pa.array(np.full(len(vectors), curve, np.int32))
                yield pa.RecordBatch.from_arrays([curve_column, places, batch["vec_id"], data], ["curve", "place", "vec_id", "v"])

    return rows.mapInArrow(placed, "curve int, place long, vec_id long, v binary")


def window_candidates(placed: DataFrame, every: int, k: int, reach: int) -> DataFrame:
    """For each query the nearest among ``reach`` neighbours on either side on each curve."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, begin = None, 0

        def search(table: pa.Table, until: int) -> pa.RecordBatch:
            ids, curve = table["vec_id"].to_numpy(), table["curve"].to_numpy()
            vectors, found = matrix(table["v"]), []
            for at in begin + np.flatnonzero(ids[begin:until] % every == 0):
                near = np.arange(max(0, at - reach), min(len(ids), at + reach + 1))
                near = near[curve[near] == curve[at]]
                found.append((ids[at], *best(vectors[at], ids[at], vectors[near], ids[near], vectors[near] @ vectors[at], k)))
            return batch_of(found)

        for batch in batches:
            held = pa.concat_tables([held, pa.table(batch)]) if held else pa.table(batch)
            if held.num_rows > 8192 + 2 * reach:
                until = held.num_rows - reach
                yield search(held, until)
                held, begin = held.slice(until - reach), reach
        if held:
            yield search(held, held.num_rows)

    return placed.repartitionByRange("curve", "place", "vec_id").sortWithinPartitions("curve", "place", "vec_id").mapInArrow(windows, FOUND)


def runs(placed: DataFrame, rows: int) -> DataFrame:
    """Runs of ``rows`` neighbours on a curve as matrices, each with its centre, its radius and the minimum of ``least``.

    Only the last run is shorter, however the vectors are partitioned: they are numbered along the curve first.
    """
    ordered = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    ordered = materialize(ordered.withColumn("at", F.monotonically_increasing_id()), "curve-order")
    part = F.shiftright("at", 33).alias("part")  # the upper bits are the partition's number
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part).agg(F.count("*").alias("n"), F.min("at").alias("start"))  # one row per partition
    parts = parts.select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("shift"))
    ordered = ordered.withColumn("part", part).join(F.broadcast(parts), "part").withColumn("at", F.col("at") + F.col("shift"))
    kinds = {"first": pa.int64(), "ids": pa.binary(), "vectors": pa.binary(), "centre": pa.list_(pa.float64())}
    kinds |= {"radius": pa.float64(), "least": pa.float64()}

    def run(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        ids, vectors = table["vec_id"].to_numpy(), matrix(table["v"])
        centre = vectors.mean(axis=0)
        radius = float(np.linalg.norm(vectors - centre, axis=1).max())
        row = {"first": int(ids[0]), "ids": ids.tobytes(), "vectors": vectors.tobytes(), "centre": centre.tolist(), "radius": radius}
        return pa.RecordBatch.from_pylist([row | {"least": table["least"].to_numpy().min()}], pa.schema(list(kinds.items())))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own = [], None
        for batch in batches:
            numbers = batch["run"].to_numpy()
            starts = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]]) if len(numbers) else []
            for start, end in zip(starts, [*starts[1:], len(numbers)]):
                if held and numbers[start] != own:
                    yield run(held)
                    held = []
                held.append(batch.slice(start, end - start))
                own = numbers[start]
        if held:
            yield run(held)

    numbered = ordered.select(F.floor(F.col("at") / rows).alias("run"), "at", "vec_id", "v", "least")
    return numbered.repartition("run").sortWithinPartitions("run", "at").mapInArrow(packed, RUN)


def search_runs(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The k nearest of each run for each query, for pairs of runs that can still hold a nearer one.

    No inner product of two balls exceeds that of their centres by more than this bound allows.
    """

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    asked = queries.select(F.col("first").alias("asked"), F.col("centre").alias("c"), F.col("radius").alias("r"), "least")
    asked = asked.withColumn("part", F.pmod(F.xxhash64("asked"), F.lit(PARTS)))
    held = data.select("first", "centre", "radius", F.explode(F.expr(f"sequence(0L, {PARTS - 1}L)")).alias("part"))
    pairs = held.join(asked, "part")
    length, other = F.sqrt(dot("c", "c")), F.sqrt(dot("centre", "centre"))
    bound = dot("centre", "c") + length * F.col("radius") + other * F.col("r") + F.col("r") * F.col("radius")
    pairs = pairs.where(bound >= F.col("least") - 1e-9).select("first", "asked")

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = vectors = None
        for batch in batches:
            for row in range(batch.num_rows):
                own = np.frombuffer(batch["ids"][row].as_py(), "<i8")
                numbers = np.frombuffer(batch["vectors"][row].as_py(), "<f8").reshape(len(own), -1)
                if batch["asked"][row].as_py() is None:  # the run itself comes first
                    ids, vectors = own, numbers
                else:
                    rough = numbers @ vectors.T
                    yield batch_of([(q, *best(v, q, vectors, ids, r, k)) for q, v, r in zip(own, numbers, rough)])

    # Runs of queries are the small side: they go to the runs to search, each of which is sent once.
    asking = pairs.join(queries.select(F.col("first").alias("asked"), "ids", "vectors"), "asked").select("first", "asked", "ids", "vectors")
    both = data.select("first", F.lit(None).cast("long").alias("asked"), "ids", "vectors").union(asking)
    return both.repartition("first").sortWithinPartitions("first", F.asc_nulls_first("asked")).mapInArrow(nearest, FOUND)


def without_idle_copies(rows: DataFrame, k: int) -> DataFrame:
    """The vectors that can be among the k nearest of any query: of equal ones only the k + 1 smallest ids.

    Equal vectors tie for every query and ties go to the smaller id, so the others never come in, even where a query is a copy itself.
    """
    order = Window.partitionBy("v").orderBy("vec_id")
    return rows.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1).drop("copy")


def nearest_of(found: DataFrame, k: int) -> DataFrame:
    """The k best of each query's candidates, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_neighbours(
    rows: DataFrame, every: int, k: int = 20, key: str = "vec_id", vector: str = "embedding", curves: int = 4, reach: int = 100
) -> DataFrame:
    """The k vectors with the largest inner product for each query: rows whose id is divisible by ``every``.

    Rows: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go to the smaller id, and a query has fewer rows
    when there are fewer others. Vectors that are null, zero, of another size than most, or hold null or
    non-finite numbers take no part. Of rows with the same id, the least vector counts. Other columns are left out.
    """
    placed = materialize(along_curves(clean(rows, key, vector), curves), "curves")
    seeds = window_candidates(placed, every, k, reach).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    seeds = materialize(nearest_of(seeds, k), "candidates")
    # The k-th best candidate so far; without k of them everything may be nearer.
    floor = seeds.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))

    first = placed.where("curve = 0").drop("curve")
    asked = first.where(F.col("vec_id") % every == 0).join(floor, "vec_id", "left").fillna(float("-inf"), "least")
    asked = materialize(runs(asked, 512), "query-runs")
    data = materialize(runs(without_idle_copies(first, k).withColumn("least", F.lit(0.0)), 16_384), "runs")
    found = seeds.select("query_id", "vec_id", "score").union(search_runs(asked, data, k))
    return nearest_of(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)
