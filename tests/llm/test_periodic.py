"""Periodic runs against a plain search. All texts are made up for these tests."""

import random

import numpy as np
import pytest

from herdlake.llm import periodic

R = random.Random(3)


def plain(words):
    """(start, length, period) of every run, by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up():
    kinds = R.choice([1, 2, 2, 3, 40])
    words = [f"w{R.randrange(kinds)}é" for _ in range(R.choice([0, 1, 5, 30, 200]))]
    for _ in range(R.randrange(4)):
        at, period = R.randint(0, len(words)), R.randint(1, 9)
        words[at:at] = (words[at : at + period] * R.randint(2, 9))[: -R.randint(1, 3)]
    return words


def test_equals_a_plain_search():
    for _ in range(40):
        texts = [made_up() for _ in range(R.randint(1, 40))]
        for words, (count, runs, collapsed) in zip(texts, periodic.search([" ".join(words) for words in texts])):
            expected = plain(words)
            assert count == len(words)
            assert [(run["start"], run["length"], run["period"]) for run in runs] == expected
            repeated = {at for start, length, period in expected for at in range(start + period, start + length)}
            assert collapsed == " ".join(word for at, word in enumerate(words) if at not in repeated)


def test_grammar_compares_like_words_do():
    string = np.array([98, *(R.choice([1, 1, 1, 2, 3]) for _ in range(3000)), 99])
    string[1000:2000] = string[10:1010].copy()
    grammar = periodic.Grammar(string)
    a = np.array([R.randrange(1, 2900) for _ in range(2000)])
    b = a + np.array([R.choice([1, 2, 990, R.randrange(1, 100)]) for _ in a])
    a, b = a[b < 3001], b[b < 3001]
    for way, step in ((periodic.FORWARD, 1), (periodic.BACKWARD, -1)):
        for i, j, found in zip(a, b, grammar.agreement(a, b, way)):
            size = 0
            while string[i + step * size] == string[j + step * size]:
                size += 1
            assert found == size


def test_rows(spark, monkeypatch):
    monkeypatch.setattr(periodic, "TOGETHER", 50)
    texts = [None, "", " \t\n", "x " * 5, "x " * 6, "a b " * 8, "a b\r\nc\x0b" * 9 + "a b x", "no run here", "no run here", "b a " * 3000]
    rows = [(n, text, "kept") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, periodic string").repartition(3)
    got = {row.doc_id: row for row in periodic.periodic_runs(docs, into="found").collect()}
    spans = {n: [tuple(run) for run in row.found.runs] for n, row in got.items()}
    assert spans == {0: [], 1: [], 2: [], 3: [], 4: [(0, 6, 1)], 5: [(0, 8, 1)], 6: [(0, 29, 3)], 7: [], 8: [], 9: [(0, 6000, 2)]}
    assert [got[n].found.collapsed for n in (0, 3, 4, 5, 6, 9)] == ["", "x x x x x", "x", "a b", "a b c x", "b a"]
    assert got[0].periodic == "kept" and got[6].found.words == 30
    assert periodic.periodic_runs(docs.limit(0)).select("periodic.words").count() == 0


@pytest.mark.parametrize("size", [1, 2, 3])
def test_tiny_strings(size):
    assert [len(part) for part in periodic.runs(np.arange(size), size)] == [0, 0, 0]
