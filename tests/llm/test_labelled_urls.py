"""URLs judged by templates learned from labels. All URLs are made up for these tests."""

import datetime as dt
from collections import defaultdict

from herdlake.llm import urls
from herdlake.llm.queries import labelled_urls
from herdlake.sources.tables import read_table


def test_labels_change_verdicts(spark):
    labelled = [(f"http://a.test/{s}/{n}", "block" if s == "bad" else "allow") for s in ("bad", "good") for n in range(20)]
    pages = ["HTTPS://www.A.test/b%61d/77?x#y", " a.test/good/77;s=5/\n", "http://a.test/bad/77/deeper", "http://b.test/bad/1", "no URL", ""]
    judged, templates = urls.judge_by_labels(
        spark.createDataFrame([(p,) for p in pages], "url string"), spark.createDataFrame(labelled, "url string, label string")
    )
    got = {r.url: (r.template, r.verdict) for r in judged.collect()}
    assert got == {
        pages[0]: ("a.test/bad/*", "block"),
        pages[1]: ("a.test/good/*", "allow"),
        **dict.fromkeys(pages[2:], (None, "allow")),
    }
    assert {(r.template, r.verdict) for r in templates.collect()} == {("bad/*", "block"), ("good/*", "allow")}


def test_held_out_urls_and_their_labels(spark, data_root, tmp_path):
    for name in ("sf0.01", "odd"):
        rows = [r for r in read_table(spark, f"{data_root}/{name}", "url_labels").collect() if r.url is not None and r.label in ("good", "bad")]
        last = max(r.labelled_at for r in rows if r.labelled_at).date()
        by_url = defaultdict(list)
        for row in rows:
            by_url[row.url].append((row.labelled_at or dt.datetime.min, row.label))
        latest = {url: {label for at, label in seen if at == max(seen)[0]} for url, seen in by_url.items()}
        dated = {url: [at for at, _ in seen if at != dt.datetime.min] for url, seen in by_url.items()}
        expected = {u: labels.pop() for u, labels in latest.items() if len(labels) == 1 and dated[u] and min(dated[u]).date() == last}

        got = labelled_urls(spark, f"{data_root}/{name}", f"{tmp_path}/{name}").collect()
        assert {r.url: r.label for r in got} == expected and len(got) == len(expected)
        verdicts = defaultdict(set)
        for row in got:
            verdicts[row.template].add(row.predicted_label)
        assert all(len(v) == 1 for v in verdicts.values())
        # About 6 % of the labels are wrong, so a perfect filter agrees with 94 %.
        assert sum(r.label == r.predicted_label for r in got) > 0.85 * len(got)
        assert spark.read.parquet(f"{tmp_path}/{name}").count() > 0


def test_no_labels_at_all(spark):
    empty = spark.createDataFrame([], "url string, label string")
    pages = spark.createDataFrame([("http://a.test/x",), (None,)], "url string")
    judged, templates = urls.judge_by_labels(pages, empty)
    assert {(r.url, r.template, r.verdict) for r in judged.collect()} == {("http://a.test/x", None, "allow"), (None, None, "allow")}
    assert templates.isEmpty()
