"""Format logged conversations for training, each once and at its full length.

Chat systems log a conversation after every turn, so most records are the
beginnings of longer ones. A running hash over the turns names every beginning.
A conversation whose own hash is the beginning of another is left out, and the rest are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlake.operators.partitioning import materialize

PREFIX = ["length", "hash", "check"]  # names a sequence of turns by 128 bits and its length


RUN = ["conv", "run"]


def numbered(turns: DataFrame) -> DataFrame:
    """Add ``length``, the turn's place in its conversation, and ``x`` and ``y``, the hashes of place and turn."""
    place = F.row_number().over(Window.partitionBy(*RUN).orderBy("turn", "hash", "check")) + F.coalesce("before", F.lit(0))
    turns = turns.withColumn("length", place)
    return turns.withColumns({"x": F.xxhash64("length", "hash"), "y": F.xxhash64("check", "length")})


def prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation and the hash of all turns up to it.

    The hash combines one hash per place and turn by exclusive or, so it runs along without holding the turns. Turns are
    cut into runs by range, so a long conversation is spread over several tasks. Each run then needs only the number
    and the combined hashes of the turns before it. At most two conversations of a run go on in another, so these are few.
    """
    ordered = turns.repartitionByRange("conv_id", "turn", "hash", "check")
    ordered = materialize(ordered.select(F.struct("conv_id").alias("conv"), "turn", "hash", "check", F.spark_partition_id().alias("run")), "turn-runs")
    whole = Window.partitionBy("conv")
    earlier = whole.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy(*RUN).agg(F.count("*").alias("n"))
    runs = runs.select(*RUN, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), (F.max("run").over(whole) > F.col("run")).alias("later"))
    split = materialize(runs.where("later or before > 0"), "split-conversations")
    sums = numbered(ordered.join(split, RUN)).groupBy(*RUN, "before", "later").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    carried = [F.bit_xor(c).over(earlier).alias(f"{c}_before") for c in ("x", "y")]
    split = materialize(sums.select(*RUN, "before", "later", *carried), "carried-hashes")

    order = Window.partitionBy(*RUN).orderBy("length")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def running(c: str) -> Column:
        return F.bit_xor(c).over(so_far).bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0)))

    return numbered(ordered.join(split, RUN, "left")).select(
        "conv.conv_id",
        "turn",
        F.col("hash").alias("own"),
        "length",
        (F.lead(F.lit(True), 1, False).over(order) | F.coalesce("later", F.lit(False))).alias("more"),
        running("x").alias("hash"),
        running("y").alias("check"),
    )


def format_conversations(chats: DataFrame, turns_per_part: int = 1000) -> DataFrame:
    """Render conversations that aren't the beginning of another one.

    Input rows are turns: ``conv_id``, ``turn`` (their order), ``role``, ``text``;
    other columns are ignored and repeated rows count once. Of equal conversations the least ``conv_id`` stays.
    Turns without a ``conv_id`` form one conversation. A null role or text is written as empty.
    Rows: ``conv_id``, ``part``, ``turns`` and ``text``. Very long conversations come in several parts, from 0,
    whose texts follow each other, so that no row grows without bound.
    """
    said = [F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    turns = chats.select("conv_id", "turn", F.xxhash64(*said).alias("hash"), F.xxhash64(F.lit(1), *reversed(said)).alias("check"))
    known = materialize(prefixes(turns.distinct()), "turn-prefixes")

    whole = known.where(~F.col("more")).groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"))
    begun = known.where("more").select(*PREFIX).distinct()  # a common first turn becomes one row
    longest = whole.join(begun, PREFIX, "left_anti").select(F.struct("conv_id").alias("conv"))

    place = known.groupBy(F.struct("conv_id").alias("conv"), "turn", "own").agg(F.min("length").alias("place"))
    kept = place.join(longest, "conv", "left_semi")
    rendered = F.concat(
        F.lit("<|im_start|>"), F.coalesce("role", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n")
    )
    texts = chats.select(F.struct("conv_id").alias("conv"), F.struct("turn").alias("t"), F.xxhash64(*said).alias("own"), rendered.alias("text"))
    texts = texts.join(kept.withColumn("t", F.struct("turn")), ["conv", "t", "own"]).select("conv", "place", "text").distinct()
    part = F.floor((F.col("place") - 1) / turns_per_part).cast("int").alias("part")
    parts = texts.groupBy("conv", part).agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("said"))
    return parts.select("conv.conv_id", "part", F.size("said").alias("turns"), F.array_join("said.text", "").alias("text"))
