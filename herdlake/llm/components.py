"""Connected components of a graph given as links between longs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.operators.partitioning import materialize


def _to_least(links: DataFrame) -> DataFrame:
    """Each link's ``u`` with the least of u and its neighbours as ``least``."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least.select("u", F.least("u", "least").alias("least")), "u")


def components(links: DataFrame) -> DataFrame:
    """The least node (``root``) that each node of a link (``u``, ``v``) can reach; the root itself gives no row.

    Alternates two steps until nothing changes: nodes hand their larger, then
    their smaller neighbours on to their least one. Each is one aggregation and one join, the links
    never grow in number, and they end as one star around each root. Every round is stored, so a lost
    executor costs one round at most.
    """
    links = materialize(links.where("u != v").select("u", "v").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        larger = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        down = larger.where("u != v").distinct()
        smaller = _to_least(down)
        smaller = smaller.select(F.explode(F.array(F.struct("v", "least"), F.struct(F.col("u").alias("v"), "least"))).alias("l"))
        links = materialize(smaller.select(F.col("l.v").alias("u"), F.col("l.least").alias("v")).where("u != v").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return links.select("u", F.col("v").alias("root"))
        before = now
