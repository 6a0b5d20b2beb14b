"""Language identification by nearest centroid.

A text is the TF-IDF vector of its letter n-grams, hashed to a fixed number of
buckets and brought to length one. Each language has several centroids, found
by clustering its training texts. The nearest centroid by cosine names the
language; a text too far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdlake.llm.texts import texts
from herdlake.operators.partitioning import spread

BUCKETS = 1 << 13
UNKNOWN = "und"
BLOCK = 1 << 20  # characters turned into n-grams at once


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """The small letter of each code point, a space for all that isn't a letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def n_grams(text: str) -> np.ndarray | None:
    """How often each bucket of one to three letters occurs; None without letters."""
    counts, found = np.zeros(BUCKETS), False
    for start in range(0, len(text), BLOCK):
        block = text[max(0, start - 2) : start + BLOCK]
        code = letters()[np.frombuffer(block.encode("utf-32-le"), "<u4")]
        code = np.r_[np.uint32(32), code, np.uint32(32)]
        code = code[np.r_[True, (code[1:] != 32) | (code[:-1] != 32)]]  # one space between words
        found |= bool((code != 32).any())
        one = code * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35) + one[1:]
        three = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0x165667B1) + one[2:]
        for hashes in (one, two, three):
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(mixed >> np.uint32(32 - 13), minlength=BUCKETS)
    return counts if found else None


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` are rows of length one, ``languages`` names each row's language.

    ``nearest`` holds, by the binary logarithm of a text's n-grams, the cosine below which it is rejected.
    """

    languages: tuple[str, ...]
    centroids: np.ndarray
    idf: np.ndarray
    nearest: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / max(np.linalg.norm(weighted), 1e-12)

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, cosine, and whether the text is close enough to be accepted."""
        counts = n_grams(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, counts is not None
        cosines = self.centroids @ self.vector(counts)
        best = int(np.argmax(cosines))
        score = float(np.clip(cosines[best], 0, 1))
        return self.languages[best], score, score >= self.nearest[size_class(counts)]


def size_class(counts: np.ndarray) -> int:
    return min(31, int(np.log2(max(1, counts.sum()))))


def clusters(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, begun with vectors far apart."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(count, len(vectors)) - 1):
        chosen.append(vectors[np.argmin((vectors @ np.array(chosen).T).max(axis=1))])
    centroids = np.array(chosen)
    for _ in range(rounds):
        own = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.array([vectors[own == k].mean(axis=0) for k in np.unique(own)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


def document_frequency(labelled: DataFrame) -> tuple[np.ndarray, int]:
    """Over all training texts: how many hold each bucket, and how many there are. At most one row per bucket and task."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in texts(batch.column(0)):
                counts = n_grams(text)
                if counts is not None:
                    total[:-1] += counts > 0
                    total[-1] += 1
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    rows = labelled.select("text").mapInArrow(held, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(BUCKETS + 1)
    for bucket, n in rows:
        total[bucket] = n
    return total[:-1], int(total[-1])


def fit(labelled: DataFrame, per_language: int = 600, centroids: int = 4, slack: float = 0.5) -> LanguageModel:
    """Learn from all rows with ``text`` and ``lang``; rows without either are ignored.

    Document frequencies cover all of them. The centroids are fitted on at most
    ``per_language`` different texts of each language, chosen by their hash, so copies count as one text. A text is
    rejected below ``slack`` times the lowest cosine met in the sample among texts of its size.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    frequency, total = document_frequency(spread(labelled))
    idf = np.log((1 + total) / (1 + frequency)) + 1

    labelled = labelled.withColumn("place", F.xxhash64("text", "lang"))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("place", 0.02).alias("different"))
    chance = F.pmod("place", F.lit(1_000_000)) * F.col("different") < 2_000_000 * per_language
    some = labelled.join(F.broadcast(sizes), "lang").where(chance)  # one row per language
    some = some.dropDuplicates(["lang", "place"])  # before the shuffle too, so a large group of copies stays small
    order = Window.partitionBy("lang").orderBy("place")
    some = some.withColumn("at", F.row_number().over(order)).where(F.col("at") <= per_language)
    blank = LanguageModel((), np.zeros((0, BUCKETS)), idf, np.zeros(32))

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        found = [c for c in map(n_grams, rows["text"]) if c is not None]
        if not found:
            return pd.DataFrame({"lang": [], "centroid": [], "lowest": []})
        vectors = np.array([blank.vector(c) for c in found], np.float32)
        centres = clusters(vectors, centroids)
        near, lowest = (vectors @ centres.T).max(axis=1), np.ones(32)
        np.minimum.at(lowest, [size_class(c) for c in found], near)
        rows = [(rows["lang"].iloc[0], c.astype("<f4").tobytes(), lowest.tolist()) for c in centres]
        return pd.DataFrame(rows, columns=["lang", "centroid", "lowest"])

    rows = some.groupBy("lang").applyInPandas(fitted, "lang string, centroid binary, lowest array<double>").collect()
    if not rows:
        return blank
    rows.sort(key=lambda r: (r["lang"], bytes(r["centroid"])))
    lowest = np.minimum.accumulate(np.min([r["lowest"] for r in rows], axis=0)[::-1])[::-1]  # short texts are never judged harder
    matrix = np.array([np.frombuffer(r["centroid"], "<f4") for r in rows])
    return LanguageModel(tuple(r["lang"] for r in rows), matrix, idf, np.where(lowest < 1, slack * lowest, 0))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct with the ``lang``, ``score`` (cosine, 0 to 1) and ``accepted`` of every whole text.

    Texts that are null or have no letter are ``und``, score 0, not accepted. A model that knows no language, for
    lack of labelled texts, can't reject any: texts with letters are ``und``, score 0, accepted. One row per input row, no
    shuffle; a column already named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x centroids x buckets, whatever the corpus

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found = [shared.value.predict(t) for t in texts(column)]
            kinds = (("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_()))
            yield pa.StructArray.from_arrays([pa.array([f[i] for f in found], k) for i, (_, k) in enumerate(kinds)], [n for n, _ in kinds])

    return spread(docs).withColumn(into, F.arrow_udf(predict, "struct<lang: string, score: double, accepted: boolean>")(F.col(text)))
