"""Near-duplicate documents by SimHash, found with binary tries.

Fingerprints are leaves of a trie over their bits. A self-join goes down pairs
of nodes together, adds up the bits that differ, and drops a pair as soon as
they exceed the limit. To spread this over a cluster, the bits are cut into one
block more than may differ: two close fingerprints agree in at least one block.
Each block in turn comes first, and all fingerprints that agree in it form one
subtrie, which one task joins with itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from herdlake.llm.components import components
from herdlake.llm.texts import texts
from herdlake.operators.partitioning import materialize, spread

BITS = 64
SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """Majority bits of the hashes of a text's word shingles, repeats included; 0 without words."""
    words = text.encode().lower().split()  # bytes change and split ASCII only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3, into: str = "fingerprint") -> DataFrame:
    """Add the 64-bit fingerprint of every whole text as a long; null texts have no words."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(np.array([fingerprint(t, shingle) for t in texts(column)], np.uint64).view(np.int64))

    return docs.withColumn(into, fingerprints(F.col(text)))


def join_tries(groups: np.ndarray, keys: np.ndarray, limit: int, most: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``keys`` that share their group and differ in at most ``limit`` bits.

    ``keys`` are distinct and sorted within each group. A trie node is a range of places;
    pairs of nodes wait on a stack and go down one bit at a time, ``most`` of them at once.
    """
    start = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, np.int64)
    end = np.r_[start[1:], len(groups)].astype(np.int64)
    several = end - start > 1
    start, end = start[several], end[several]
    stack = [(BITS - 1, start, end, start, end, np.zeros(len(start), np.int8))] if len(start) else []
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while stack:
        bit, a, a_end, b, b_end, used = stack.pop()
        if bit < 0:  # leaves: one key each
            left.append(a[a != b])
            right.append(b[a != b])
            continue
        if len(a) > most:
            half = len(a) // 2
            stack += [(bit, *(x[:half] for x in (a, a_end, b, b_end, used))), (bit, *(x[half:] for x in (a, a_end, b, b_end, used)))]
            continue
        ones = np.r_[0, np.cumsum((keys >> np.uint64(bit)) & np.uint64(1))].astype(np.int64)
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        sides = [
            (a, a_mid, b, b_mid, used, np.ones(len(a), bool)),
            (a_mid, a_end, b_mid, b_end, used, np.ones(len(a), bool)),
            (a, a_mid, b_mid, b_end, used + 1, used < limit),
            (a_mid, a_end, b, b_mid, used + 1, (used < limit) & ~same),  # a node with itself: one of the two crossings
        ]
        joined = []
        for a1, a2, b1, b2, bits, fits in sides:
            # A single key with itself has no pairs.
            go = fits & (a2 > a1) & (b2 > b1) & ((a1 != b1) | (a2 - a1 > 1))
            joined.append([x[go] for x in (a1, a2, b1, b2, bits)])
        down = [np.concatenate(x) for x in zip(*joined)]
        if len(down[0]):
            stack.append((bit - 1, *down))
    return np.concatenate(left), np.concatenate(right)


def by_block(rows: DataFrame, bits: int, limit: int) -> tuple[DataFrame, int]:
    """Send each row to one node per block of the ``bits`` in ``rest``; also how many bits remain in ``rest``.

    There is one block more than bits may differ, so close fingerprints agree in a block and meet in its node.
    Widths differ by one at most; where a wider block is taken out, the top one of the remaining bits is 0.
    """
    cuts, nodes = [bits * n // (limit + 1) for n in range(limit + 2)], []
    for start, end in zip(cuts, cuts[1:]):
        block = F.shiftrightunsigned("rest", start).bitwiseAND(F.lit((1 << end - start) - 1))
        below = F.col("rest").bitwiseAND(F.lit((1 << start) - 1))
        above = F.shiftleft(F.shiftrightunsigned("rest", end), start) if end < BITS else F.lit(0)
        nodes.append(F.struct(F.concat_ws(":", "node", F.lit(start), block).alias("node"), above.bitwiseOR(below).alias("rest")))
    rows = rows.select("fingerprint", F.explode(F.array(*nodes)).alias("n")).select("fingerprint", "n.node", "n.rest")
    return rows, bits - bits // (limit + 1)


def close_pairs(prints: DataFrame, limit: int, column: str = "fingerprint", largest: int = 100_000) -> DataFrame:
    """Links (``u``, ``v``) between distinct fingerprints that differ in at most ``limit`` bits.

    The fingerprints of a node are joined in one task. A node with more than ``largest`` of
    them is dealt out again by blocks of the bits that remain, until all fit: no pair is lost, and no task gets a hot node whole.
    """
    rows = prints.select(F.col(column).alias("fingerprint"), F.lit("").alias("node"), F.col(column).alias("rest"))
    rows, free = by_block(rows, BITS, limit)
    while free > limit:  # with fewer bits there are no blocks enough, and only few fingerprints in a node
        large = rows.groupBy("node").count().where(F.col("count") > largest).select("node")
        if large.isEmpty():
            break
        again, free = by_block(rows.join(large, "node", "left_semi"), free, limit)
        rows = materialize(rows.join(large, "node", "left_anti").select("fingerprint", "node", "rest").union(again), "nodes")

    def links(table: pa.Table) -> pa.RecordBatch:
        node = np.unique(table["node"].to_numpy(), return_inverse=True)[1]
        key = table["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((key, node))
        left, right = join_tries(node[order], key[order], limit)
        key = key[order].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(key[left]), pa.array(key[right])], ["u", "v"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.concat_tables([held, pa.table(batch)]) if held else pa.table(batch)
            if held.num_rows >= 50_000:
                # The last node may go on in the next batch.
                ready = int(np.argmax(held["node"].to_numpy() == held["node"][-1].as_py()))
                yield links(held.slice(0, ready))
                held = held.slice(ready)
        if held:
            yield links(held)

    rows = rows.select("node", "fingerprint").repartition("node").sortWithinPartitions("node")
    return rows.mapInArrow(pairs, "u long, v long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, limit: int = 2) -> DataFrame:
    """Group documents whose fingerprints link, directly or over others, at ``limit`` differing bits.

    Rows: the key, ``fingerprint`` (long) and ``component_id``, the least key of
    the group; one row per input row. Texts without words share fingerprint 0 and are linked like others. Rows with
    a null key get a group by their text like all, but never name it. Other columns are left out.
    """
    prints = with_fingerprint(spread(docs.select(F.col(key), F.col(text).alias("_text"))), "_text", shingle)
    prints = materialize(prints.select(key, "fingerprint"), "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    roots = components(close_pairs(least, limit)).withColumnRenamed("u", "fingerprint")
    groups = least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = materialize(groups, "groups")
    named = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, limit: int = 2) -> DataFrame:
    """One row of each group of near-duplicates, the one of the least key, with all its columns.

    If that key repeats, the row of the least hash stays, once. Rows to leave out are named by a 64-bit hash of key and
    text. That list is stored first, so Spark knows its size and only shuffles whole texts when it is large.
    """
    row = F.xxhash64(key, text)
    groups = near_duplicates(docs.select(F.struct(key, row.alias("row")).alias("_key"), text), "_key", text, shingle, limit)
    first = F.bool_or(F.col("_key") == F.col("component_id")).alias("first")
    rows = groups.groupBy(F.col("_key.row").alias("_row")).agg(first, F.count("*").alias("copies"))
    gone = materialize(rows.where("not first or copies > 1").select("_row", "first"), "left-out")
    again = docs.join(gone.where("first"), row == F.col("_row"), "left_semi").dropDuplicates([key, text])
    return docs.join(gone.select("_row"), row == F.col("_row"), "left_anti").unionByName(again)
