"""Small helpers for Arrow functions that go through a column of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa


def slices(column: pa.Array, rows: int = 256) -> Iterator[pa.Array]:
    """A column in short stretches, so that few values are Python objects at a time."""
    for start in range(0, len(column), rows):
        yield column.slice(start, rows)


def texts(column: pa.Array) -> Iterator[str]:
    """The texts of a column in order, null as the empty text."""
    for part in slices(column):
        for text in part.to_pylist():
            yield text or ""


class Memo(dict):
    """Results by word, computed when a word is first seen.

    Natural text repeats its words, so most look-ups cost one hash. Frequent
    words come early: those found after the table is full, and long ones, are
    not kept. So its memory is bounded whatever the corpus holds.
    """

    def __init__(self, compute: Callable | None = None, limit: int = 500_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, word):
        value = self.compute(word)
        if len(self) < self.limit and len(word) <= self.longest:
            self[word] = value
        return value

    def of(self, lists: list[list], compute_all: Callable[[list], Iterable]) -> list[list]:
        """The results of the words of each list; ``compute_all`` gets all words not yet known at once."""
        found = [list(map(self.get, words)) for words in lists]
        new = list({w for words, values in zip(lists, found) for w, v in zip(words, values) if v is None})
        fresh = dict(zip(new, compute_all(new))) if new else {}
        for at, (words, values) in enumerate(zip(lists, found)):
            if None in values:
                found[at] = [fresh[w] if v is None else v for w, v in zip(words, values)]
        for word, value in fresh.items():
            if len(self) < self.limit and len(word) <= self.longest:
                self[word] = value
        return found
