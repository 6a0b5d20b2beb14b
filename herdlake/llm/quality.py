"""Quality rules for documents: per-text measures, and lines that many documents of a host share.

Menus, licences and notices repeat over a host's documents. Their lines are
found by how many distinct documents hold them, and a document with little left
without them is rejected. Copies of a document share all their lines too, but
they are one text: documents are told apart by the smallest hashes of their word
triples outside widely held lines, which near copies mostly have in common. No line is lost
altogether: if all documents with a common line would go, one of them stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from herdlake.llm.texts import texts
from herdlake.operators.partitioning import materialize, spread

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
FACTORS = np.array([pow(0x9E3779B97F4A7C15, n, 1 << 64) for n in range(1, WINDOW + 1)], np.uint64)

MEASURES = "n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long"
LINE = ["line", "words", "first", "second"]
FEATURES = f"struct<{MEASURES}, lines: array<struct<line: long, words: int, first: int, second: int>>>"


def repeated_words(windows: np.ndarray) -> int:
    """Words covered by windows whose hash occurs more than once."""
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    starts = np.unique(np.r_[order[1:][same], order[:-1][same]])
    return int(np.minimum(np.diff(starts, append=starts[-1] + WINDOW), WINDOW).sum())


def least_hashes(words: np.ndarray, lengths: list[int]) -> list[list[int]]:
    """For each line, the smallest hash of its word triples in two orders; its last words count as shorter runs.

    The least of them over several lines tell texts apart: those with a share s of their triples in common agree in
    both orders with a chance of about s squared.
    """
    if not lengths:
        return []
    start = np.cumsum([0, *lengths[:-1]])
    left = np.repeat(start + lengths, lengths) - np.arange(len(words))
    triples = words * FACTORS[0]
    triples[:-1] += words[1:] * FACTORS[1] * (left[:-1] > 1)
    triples[:-2] += words[2:] * FACTORS[2] * (left[:-2] > 2)
    other = (triples ^ (triples >> np.uint64(31))) * FACTORS[3]
    return np.array([np.minimum.reduceat(h >> np.uint64(33), start) for h in (triples, other)]).T.tolist()


def features(text: str) -> tuple:
    """Measures of a text, and its normalised lines with their words and least hashes."""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    if len(words) >= WINDOW:
        windows = sum(hashes[i : len(words) - WINDOW + 1 + i] * factor for i, factor in enumerate(FACTORS))
        repeated = repeated_words(windows)
    else:
        repeated = 0
    seen: dict[int, list[int]] = {}
    parts = [line.lower().encode().split() for line in lines]
    for part, least in zip(parts, least_hashes(hashes, [*map(len, parts)])):
        seen.setdefault(xxh64_intdigest(b" ".join(part)), [0, *least])[0] += len(part)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        seen,
    )


def text_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in batches:
        rows = [features(text) for text in texts(column)] or [(0,) * 5 + ({},)]
        *measures, seen = zip(*rows[: len(column)]) if len(column) else [()] * 6
        offsets = np.cumsum([0, *map(len, seen)])
        lines = np.array([line for found in seen for line in found], np.uint64).view(np.int64)
        values = np.array([v for found in seen for v in found.values()], np.int32).reshape(-1, 3)
        held = pa.StructArray.from_arrays([pa.array(lines), *(pa.array(v.copy()) for v in values.T)], LINE)
        yield pa.StructArray.from_arrays(
            [
                *(pa.array(m, pa.int64()) for m in measures),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), held),
            ],
            [*(m.split(":")[0] for m in MEASURES.split(", ")), "lines"],
        )


def widely_held(lines: DataFrame, max_documents: int) -> DataFrame:
    """Each ``_row`` with lines that more than ``max_documents`` rows of its host hold: these lines as ``shared``.

    ``identity`` is the same for most near copies of a text. It comes from the other lines, so that a long template
    doesn't make different documents alike; without other lines it is ``content``, which names the set of all lines.
    """
    wide = lines.groupBy("line").count().where(F.col("count") > max_documents)
    wide = materialize(wide.select("line", F.lit(True).alias("wide")), "wide-lines")
    own = F.col("wide").isNull()
    rows = lines.join(wide, "line", "left").groupBy("_row", "n_words", "base_failed").agg(
        F.min(F.when(own, F.col("first"))).alias("first"),
        F.min(F.when(own, F.col("second"))).alias("second"),
        F.bit_xor("line").alias("content"),
        F.collect_list(F.when(~own, F.struct("line", "words"))).alias("shared"),
    )
    identity = F.when(F.col("first").isNull(), F.col("content")).otherwise(F.xxhash64("first", "second"))
    rows = rows.where(F.size("shared") > 0).withColumn("identity", identity).drop("first", "second")
    return materialize(rows, "shared-lines")


def common_lines(rows: DataFrame, max_documents: int) -> DataFrame:
    """Lines that more than ``max_documents`` distinct documents of their host hold, from ``widely_held`` rows."""
    held = rows.select("identity", F.explode("shared.line").alias("line")).distinct()
    return materialize(held.groupBy("line").count().where(F.col("count") > max_documents).select("line"), "common-lines")


def last_holders(rows: DataFrame) -> DataFrame:
    """The ``content`` of documents to keep so that every common line stays in one: the least for each line that none keeps."""
    held = rows.select("content", "hollow", "base_failed", F.explode("common").alias("line"))
    keeps, least = ~F.col("hollow") & ~F.col("base_failed"), F.when(F.col("hollow") & ~F.col("base_failed"), F.col("content"))
    lost = held.groupBy("line").agg(F.bool_or(keeps).alias("held"), F.min(least).alias("content")).where("not held and content is not null")
    return lost.select("content", F.lit(True).alias("last")).distinct()


def judge(
    docs: DataFrame,
    keep: list[str],
    text: str = "text",
    host: str = "source",
    max_documents: int = 20,
    min_left: float = 0.4,
    min_words: int = 20,
    max_repeated: float = 0.3,
) -> DataFrame:
    """Measure and judge every document by its whole text; one row per input row.

    Rows: the columns named in ``keep``, the measures, ``base_failed`` (fewer
    than ``min_words`` words, or more than ``max_repeated`` of them in repeated
    windows), ``common_words`` (those in lines that more than ``max_documents`` distinct documents of the host hold) and
    ``kept``: false if the base rules fail or less than ``min_left`` of the words is outside common lines. Of documents
    rejected for common lines that no kept one holds, one stays, with its exact copies.
    Null texts have no words; null hosts are one host. Repeated rows are judged
    alike. Measures replace columns of the same name.
    """
    measures = [m.split(":")[0] for m in MEASURES.split(", ")]
    own = [c for c in keep if c not in measures]
    found = spread(docs.select(*own, F.col(host).alias("_host"), F.col(text).alias("_text")))
    found = found.select(*own, "_host", F.arrow_udf(text_features, FEATURES)("_text").alias("_found"), F.monotonically_increasing_id().alias("_row"))
    found = materialize(found.select(*own, "_host", "_row", "_found.*"), "line-features")
    n = F.col("n_words")
    failed = ((n < min_words) | (F.col("n_repeat_words") > max_repeated * n)).alias("base_failed")

    lines = found.select("_row", "_host", "n_words", failed, F.explode("lines").alias("l"))
    line = F.xxhash64(F.coalesce(F.col("_host").cast("string"), F.lit("")), "l.line").alias("line")
    rows = widely_held(lines.select("_row", "n_words", "base_failed", line, "l.words", "l.first", "l.second"), max_documents)
    held = rows.select("_row", "n_words", "base_failed", "content", F.explode("shared").alias("l")).select("*", "l.*").drop("l")
    held = held.join(common_lines(rows, max_documents), "line").groupBy("_row", "n_words", "base_failed", "content")
    held = held.agg(F.sum("words").alias("common_words"), F.collect_list("line").alias("common"))
    held = materialize(held.withColumn("hollow", n - F.col("common_words") < min_left * n), "common-words")
    removed = held.join(last_holders(held), "content", "left").select("_row", "common_words", (F.col("hollow") & F.col("last").isNull()).alias("hollow"))

    return found.join(removed, "_row", "left").select(
        *own,
        *measures,
        F.coalesce("common_words", F.lit(0)).alias("common_words"),
        failed,
        (~failed & ~F.coalesce("hollow", F.lit(False))).alias("kept"),
    )


def keep_good(docs: DataFrame, text: str = "text", host: str = "source", **limits) -> DataFrame:
    """The rows whose document passes ``judge``, with all their columns.

    The list of rejected ones is stored first, so Spark knows its size and only shuffles whole texts when it is large.
    """
    key = F.xxhash64(F.coalesce(text, F.lit("")), F.coalesce(F.col(host).cast("string"), F.lit("")))
    verdicts = judge(docs.select(text, host, key.alias("_key")), ["_key"], text, host, **limits)
    bad = materialize(verdicts.where(~F.col("kept")).select("_key").distinct(), "rejected")
    return docs.join(bad, key == bad["_key"], "left_anti")
