"""Find stretches of words that repeat with a period, by recompression.

Texts are strings of word numbers. Two steps alternate: repeats of one symbol
become a block, and neighbours become a pair where one symbol counts as left and the next as
right. Equal stretches are cut alike, so the levels form a run-length grammar
that tells how far two places agree in a logarithmic number of steps. A run of
four periods covers a place of the grid of width three periods, so every grid
place that equals the one a period further on is extended both ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.llm.texts import texts
from herdlake.operators.partitioning import spread

TOGETHER = 1 << 17  # words compressed as one string; a longer text is a string of its own
MINIMUM, PERIODS = 6, 4  # a run has at least so many words and so many periods
BACKWARD, FORWARD = 0, 1


def chance(symbols: np.ndarray, level: int) -> np.ndarray:
    """True for half of the symbols, other ones at each level."""
    mixed = symbols.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level << 40)
    return (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(63) == 1


class Grammar:
    """The levels of a compressed string, one after another in flat arrays.

    A node has a ``symbol`` and lies in the node ``up`` of the next level. For each direction, ``edge`` says whether
    it is the node where its parent is entered, ``left`` counts the equal symbols from it to the end of their
    block, and ``down`` is the node below where it is entered. The string's first and last symbols must occur once.
    """

    def __init__(self, string: np.ndarray):
        symbols, ups, edges, lefts = [], [], ([], []), ([], [])
        downs = [np.full(len(string), -1)], [np.full(len(string), -1)]
        base, names, level = 0, int(string.max()) + 1, 0
        while len(string) > 1:
            blocks, level = level % 2 == 0, level + 1
            if blocks:
                joined = string[1:] == string[:-1]
            else:
                is_left = chance(string, level)
                joined = is_left[:-1] & ~is_left[1:]
            if not joined.any():
                continue
            first, last = np.r_[True, ~joined], np.r_[~joined, True]
            starts, ends, parent = np.flatnonzero(first), np.flatnonzero(last), np.cumsum(first) - 1
            at = np.arange(len(string))
            symbols.append(string)
            ups.append(parent + base + len(string))
            for way, edge, outer, far in ((FORWARD, first, starts, ends), (BACKWARD, last, ends, starts)):
                edges[way].append(edge)
                lefts[way].append(np.abs(far[parent] - at) + 1 if blocks else np.ones(len(string), np.int64))
                downs[way].append(outer + base)
            base += len(string)
            many = ends > starts
            content = string[starts[many]] * np.int64(max(names, len(string)) + 1) + (ends - starts if blocks else string[ends])[many]
            known, number = np.unique(content, return_inverse=True)
            string = string[starts]
            string[many] = names + number
            names += len(known)
        symbols.append(string)
        ups.append(np.full(len(string), -1))
        for way in (BACKWARD, FORWARD):
            edges[way].append(np.zeros(len(string), bool))
            lefts[way].append(np.ones(len(string), np.int64))
        self.words = len(symbols[0])
        self.symbol, self.up = np.concatenate(symbols), np.concatenate(ups)
        self.edge, self.left, self.down = ([np.concatenate(a) for a in both] for both in (edges, lefts, downs))

    def agreement(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """How many words from each place in ``a`` on equal those from its partner in ``b`` on, in one direction.

        While symbols are equal, a pair of places rises a level or moves on; at a difference it sinks, down to the words.
        """
        edge, left, down, step = self.edge[way], self.left[way], self.down[way], 1 if way == FORWARD else -1
        result = np.zeros(len(a), np.int64)
        query, i, j, rising = np.arange(len(a)), a, b, np.ones(len(a), bool)
        while len(query):
            same = self.symbol[i] == self.symbol[j]
            ended = ~same & (i < self.words)
            result[query[ended]] = np.abs(i - a[query])[ended]
            query, i, j, same, rising = (x[~ended] for x in (query, i, j, same, rising & same))
            rise, move = rising & edge[i] & edge[j], step * np.minimum(left[i], left[j])
            i, j = (np.where(rise, self.up[n], np.where(same, n + move, down[n])) for n in (i, j))
        return result


def runs(string: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run in a string, by start and period; no text in it is longer than ``longest``.

    Its first and last symbols must occur once, as must those between texts.
    """
    places, periods = [], []
    for period in range(1, longest // PERIODS + 1):
        width = (PERIODS - 1) * period
        equal = np.flatnonzero(string[:-period:width] == string[period::width])
        if len(equal):
            places.append(equal * width)
            periods.append(np.full(len(equal), period))
    if not places:
        return (np.zeros(0, np.int64),) * 3
    at, period, grammar = np.concatenate(places), np.concatenate(periods), Grammar(string)
    start = at + 1 - grammar.agreement(at, at + period, BACKWARD)
    end = at + period + grammar.agreement(at, at + period, FORWARD)
    enough = end - start >= np.maximum(MINIMUM, PERIODS * period)
    found = np.unique(np.stack([start, end, period])[:, enough], axis=1)
    smallest = np.r_[True, (found[:2, 1:] != found[:2, :-1]).any(axis=0)][: found.shape[1]]  # its multiples span the same words
    start, end, period = found[:, smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def search(batch: list[str]) -> Iterator[tuple[int, list[dict], str]]:
    """Number of words, runs, and collapsed text of each text; all are compressed as one string."""
    words = [text.encode().split() for text in batch]  # bytes are split at ASCII white space only
    sizes = np.array([len(w) for w in words])
    numbers = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    offsets = np.cumsum(np.r_[1, sizes + 1])  # a symbol of its own lies before, between and after the texts
    string = len(numbers) + np.arange(offsets[-1])
    inside = np.ones(len(string), bool)
    inside[offsets - 1] = False
    string[inside] = numbers
    start, end, period = runs(string, int(sizes.max()))
    depth = np.zeros(len(string) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    dropped = np.cumsum(depth) > 0
    first = np.searchsorted(start, offsets)
    for n, own in enumerate(words):
        here = slice(first[n], first[n + 1])
        found = []
        if first[n] < first[n + 1]:
            spans = zip((start[here] - offsets[n]).tolist(), (end[here] - start[here]).tolist(), period[here].tolist())
            found = [{"start": s, "length": size, "period": q} for s, size, q in spans]
            own = [w for w, gone in zip(own, dropped[offsets[n] : offsets[n + 1]].tolist()) if not gone]
        yield int(sizes[n]), found, b" ".join(own).decode()


def periodic_runs(docs: DataFrame, text: str = "text", into: str = "periodic") -> DataFrame:
    """Add a struct with the periodic runs of every whole text.

    Words are what ASCII white space separates, numbered from 0. A run is a stretch of at least six words and four
    periods whose words equal those a period further on, as long as it can be; its period is the smallest.
    ``words`` is their number, ``runs`` holds ``start``, ``length`` and ``period`` by start and period, and ``collapsed`` is the
    text without the words that a run repeats after its first period, joined by single spaces. Null and
    empty texts have no words. Every input row gives one row, and a column already named ``into`` is replaced. Rows
    stay where they are: no shuffle. Memory follows the longest text.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found, batch, chars = [], [], 0
            for value in texts(column):
                if batch and chars + len(value) > 6 * TOGETHER:
                    found += search(batch)
                    batch, chars = [], 0
                batch.append(value)
                chars += len(value)
            found += search(batch) if batch else []
            words, spans, collapsed = zip(*found) if found else ((), (), ())
            parts = [pa.array(words, pa.int64()), pa.array(spans, pa.list_(run)), pa.array(collapsed, pa.string())]
            yield pa.StructArray.from_arrays(parts, ["words", "runs", "collapsed"])

    return spread(docs).withColumn(into, find(F.col(text)))
