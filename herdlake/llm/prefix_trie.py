"""Count what conversations share: the trie of their first turns.

Every conversation becomes the path of its turns' hashes. Splitters cut the
sorted paths into shards of about equal size. A node whose members lie in several
shards is the beginning of a splitter; the trie of the splitters is the skeleton. Tasks know it and
finish every other node of their own shard. For the nodes of the
skeleton they write partial aggregates, which are then added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.operators.partitioning import materialize

HASH = 16  # bytes that stand for a turn
LEAST = -(1 << 63)
CHUNK = 50_000  # conversation ids written as one text

NODE = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
LONG, BYTES, TEXT = ("long", pa.int64()), ("binary", pa.binary()), ("string", pa.string())
FOUND = dict.fromkeys(NODE, LONG) | {
    "ends_sha256": TEXT,
    "skeleton": BYTES,  # names a node that other shards may hold a part of
    "above": BYTES,  # names such a parent
    "chars": LONG,
    "shard": LONG,
    "chunk": LONG,
    "ends": TEXT,
}


def ddl(types: dict) -> str:
    return ", ".join(f"{name} {kind}" for name, (kind, _) in types.items())


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths begin with alike."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // HASH
    return next(at for at in range(0, size, HASH) if a[at : at + HASH] != b[at : at + HASH]) // HASH


def splitters(sample: Iterable[tuple[bytes, int]], shards: int) -> list[tuple[bytes, int]]:
    """Places that cut sorted (path, id) pairs into shards, each with the shortest path that does."""
    keys = sorted(sample)
    cuts = []
    for at in sorted({len(keys) * n // shards for n in range(1, shards)} - {0}):
        turns = shared_turns(keys[at - 1][0], keys[at][0]) + 1
        path, conv = keys[at]
        cuts.append((path[: turns * HASH], LEAST) if turns * HASH <= len(path) else (path, conv))
    return cuts


@dataclass
class Node:
    """An open node: totals of its members and finished children so far."""

    depth: int
    chars: int
    skeleton: bytes | None
    least: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    digest: object = None
    waiting: list[dict] = field(default_factory=list)  # finished children, which lack this node's least member

    def totals(self) -> dict:
        return {
            "depth": self.depth,
            "conv_id": self.least,
            "n_convs": self.convs,
            "n_children": self.children,
            "n_leaves": self.leaves,
            "saved_tokens": self.saved,
        }

    def take(self, least: int) -> None:
        """Count a member."""
        self.least = least if self.least is None else min(self.least, least)


class Shard:
    """Goes through the sorted paths of one shard and yields rows of ``FOUND``."""

    def __init__(self, number: int, cuts: list[tuple[bytes, int]]):
        self.number, self.borders = number, [path for path, _ in cuts[max(0, number - 1) : number + 1]]
        self.path, self.open, self.chunks, self.rows = b"", [], 0, []

    def pass_ends(self, node: Node) -> None:
        """Hand on the ids that end at a node: to its digest, or as a text where other shards may hold more of them."""
        text, node.ends = ",".join(map(str, node.ends)), []
        if node.skeleton is not None:
            self.chunks += 1
            self.rows.append({"skeleton": node.skeleton, "shard": self.number, "chunk": self.chunks, "ends": text})
        elif node.digest is None:
            node.digest = hashlib.sha256(text.encode())
        else:
            node.digest.update(f",{text}".encode())

    def close(self) -> None:
        """Finish the deepest open node."""
        node = self.open.pop()
        above = self.open[-1] if self.open else None
        if node.ends:
            self.pass_ends(node)
        if node.skeleton is not None:
            self.rows.append(node.totals() | {"skeleton": node.skeleton, "above": above and above.skeleton, "chars": node.chars})
            return
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * node.chars
        self.rows += (child | {"parent_conv_id": node.least} for child in node.waiting)
        row = node.totals() | {"ends_sha256": (node.digest or hashlib.sha256()).hexdigest(), "above": above.skeleton}
        (above.waiting if above.skeleton is None else self.rows).append(row)
        above.take(node.least)
        above.convs += node.convs
        above.children += 1
        above.leaves += node.leaves
        above.saved += node.saved

    def add(self, conv: int, path: bytes, chars: list[int]) -> None:
        """Take in the next conversation."""
        same = shared_turns(self.path, path)
        while len(self.open) > same + 1:
            self.close()
        spanning = max((shared_turns(path, border) for border in self.borders), default=0)
        for depth in range(len(self.open), len(path) // HASH + 1):
            name = hashlib.sha256(path[: depth * HASH]).digest() if depth <= spanning else None
            self.open.append(Node(depth, chars[depth - 1] if depth else 0, name))
        self.path, node = path, self.open[-1]
        node.take(conv)
        node.convs += 1
        node.ends.append(conv)
        if len(node.ends) == CHUNK:
            self.pass_ends(node)

    def walk(self, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                self.add(row["conv_id"], row["path"], row["chars"])
                yield from self.rows
                self.rows = []
        while self.open:
            self.close()
        yield from self.rows


def batched(rows: Iterator[dict], types: dict, size: int = 5000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches."""
    schema = pa.schema([(name, kind) for name, (_, kind) in types.items()])
    while block := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(block, schema)


def paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` and the code points of each turn's text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    said = F.struct("turn", digest.alias("hash"), F.length(text).alias("chars"))
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).alias("said")))
    rows = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return rows.select("conv_id", F.unhex(F.array_join("said.hash", "")).alias("path"), F.col("said.chars").alias("chars"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None, sample: int = 20) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    Input rows are turns: ``conv_id``, ``turn`` (their order, null first; ties by content), ``role`` and ``text``; null role or text
    counts as empty, repeated rows are turns of their own, rows without ``conv_id`` and other columns are ignored.
    ``conversations`` may name further ``conv_id``s, which have no turns. Without any conversation there are no rows.

    A node's members are the conversations that begin with it. ``conv_id`` is its least member, ``depth`` its number of turns,
    ``parent_conv_id`` its parent's least member, ``n_convs`` its members and ``n_children`` its children. Over
    its subtree, itself included, ``n_leaves`` counts nodes without children, and ``saved_tokens`` adds up the code points that storing
    each last turn once saves. ``ends_sha256`` is the SHA-256 of the ascending ids, joined by commas, of members without further turns.

    Splitters come from a sample of ``sample`` paths per shard; they decide on balance only. A task
    holds the nodes of its shard that wait for their parent; a row holds 20 bytes per turn of its conversation.
    """
    spark = turns.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = materialize(paths(turns, conversations), "conversation-paths")
    some = known.select("path", "conv_id").orderBy(F.xxhash64("conv_id"), "conv_id").limit(sample * shards)
    cuts = splitters(((bytes(row.path), row.conv_id) for row in some.collect()), shards)

    @F.arrow_udf("int")
    def shard_of(path: pa.Array, conv: pa.Array) -> pa.Array:
        return pa.array((bisect_right(cuts, key) for key in zip(path.to_pylist(), conv.to_pylist())), pa.int32())

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is not None:
            yield from batched(Shard(first["shard"][0].as_py(), cuts).walk(chain([first], batches)), FOUND)

    sharded = known.withColumn("shard", shard_of("path", "conv_id")).repartitionById(len(cuts) + 1, "shard")
    found = materialize(sharded.sortWithinPartitions("path", "conv_id").mapInArrow(finish, ddl(FOUND)), "trie-nodes")

    skeleton = reduced(found.where("skeleton is not null and chunk is null"))
    skeleton = spark.createDataFrame(skeleton, "skeleton binary, " + ", ".join(f"{name} long" for name in NODE))
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    spanning = skeleton.join(ends_digests(found.where("chunk is not null")), "skeleton", "left").select(*NODE, ends)
    parents = skeleton.select(F.col("skeleton").alias("above"), F.col("conv_id").alias("above_conv_id"))
    local = found.where("skeleton is null").join(F.broadcast(parents), "above", "left")  # bounded by the splitters
    local = local.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    return local.select(*NODE, "ends_sha256").union(spanning)


def reduced(partial: DataFrame) -> list[tuple]:
    """Whole rows of the skeleton's nodes, added up over shards and then from the deepest nodes to the root.

    There are at most as many as the splitters have turns, which the driver holds already.
    """
    added = ["n_convs", "n_leaves", "saved_tokens"]
    sums = [F.sum(name).alias(name) for name in [*added, "n_children"]]
    same = [F.first(name).alias(name) for name in ("above", "depth", "chars")]
    rows = partial.groupBy("skeleton").agg(F.min("conv_id").alias("conv_id"), *same, *sums).collect()
    nodes = {row.skeleton: row.asDict() for row in rows}
    for node in sorted(rows, key=lambda row: -row.depth):
        node = nodes[node.skeleton]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if above := nodes.get(node["above"]):
            above |= {name: above[name] + node[name] for name in added}
            above["n_children"] += 1
            above["conv_id"] = node["conv_id"] if above["conv_id"] is None else min(above["conv_id"], node["conv_id"])
    for node in nodes.values():
        node["parent_conv_id"] = nodes[node["above"]]["conv_id"] if node["above"] else None
    return [(name, *(node[column] for column in NODE)) for name, node in nodes.items()]


def ends_digests(chunks: DataFrame) -> DataFrame:
    """SHA-256 of each skeleton node's ids. Their texts go through one task per node in order, a chunk at a time."""
    types = {"skeleton": BYTES, "ends_sha256": TEXT}

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in ("skeleton", "ends"))))
        for name, node in groupby(rows, key=itemgetter(0)):
            digest = hashlib.sha256(next(node)[1].encode())
            for _, ends in node:
                digest.update(f",{ends}".encode())
            yield {"skeleton": name, "ends_sha256": digest.hexdigest()}

    ordered = chunks.repartition("skeleton").sortWithinPartitions("skeleton", "shard", "chunk").select("skeleton", "ends")
    return ordered.mapInArrow(lambda batches: batched(digests(batches), types), ddl(types))
