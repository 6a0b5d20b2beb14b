"""The quality model on held-out texts. All texts are made up for these tests."""

import random

from pyspark.sql import functions as F

from herdlake.llm import quality_model

R = random.Random(9)
DOCS = "doc_id long, text string, n_chars long, score string, _features string"


def text(good):
    words = ["".join(R.choice("aeinrst") for _ in range(R.randint(2, 8))) for _ in range(R.randint(20, 120))]
    return " ".join(words) + "." if good else R.choice(["### ", "!! ", "$$$ | "]).join(words)


def labelled(spark, count):
    rows = [(n, text(n % 4 > 0), R.choice([None, 5]), "old", None) for n in range(count)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3).cache()
    return docs, docs.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("label"))


def test_ranks_held_out_texts(spark):
    docs, labels = labelled(spark, 400)
    model = quality_model.fit(docs, labels.where("doc_id >= 100"), "doc_id", ["n_chars"])
    scored = quality_model.score(docs.where("doc_id < 100"), model, ["n_chars"])
    assert scored.columns == ["doc_id", "text", "n_chars", "_features", "score"]
    scores = {row.doc_id: row.score for row in scored.collect()}
    assert len(scores) == 100 and all(0 <= s <= 1 for s in scores.values())
    assert min(s for n, s in scores.items() if n % 4) > max(s for n, s in scores.items() if n % 4 == 0)


def test_copies_weigh_once(spark):
    docs, labels = labelled(spark, 200)
    copies = spark.range(1000, 9000).select(F.col("id").alias("doc_id"), F.lit("one text with a single odd label").alias("text"), F.lit(1).alias("n_chars"))
    both = docs.select("doc_id", "text", "n_chars").union(copies)
    model = quality_model.fit(both, labels.union(copies.select("doc_id", F.lit(0))), "doc_id", ["n_chars"], per_label=9000)
    right = quality_model.score(docs, model, ["n_chars"]).where((F.col("score") >= 0.5) == (F.col("doc_id") % 4 > 0)).count()
    assert right >= 190


def test_odd_rows(spark):
    docs, labels = labelled(spark, 60)
    model = quality_model.fit(docs, labels, "doc_id", [])
    rows = [(1, None, None, None, None), (2, "", None, None, None), (2, "", None, None, None), (3, "###" * 50_000, None, None, None)]
    scores = [row.score for row in quality_model.score(spark.createDataFrame(rows, DOCS), model, []).orderBy("doc_id").collect()]
    assert len(scores) == 4 and scores[0] == scores[1] == scores[2] and all(0 <= s <= 1 for s in scores)
    one_label = quality_model.fit(docs, labels.where("label = 1"), "doc_id", [])
    assert one_label is None
    assert {row.score for row in quality_model.score(docs, one_label, []).collect()} == {0.5}
    assert quality_model.fit(docs.limit(0), labels, "doc_id", []) is None
    assert quality_model.score(docs.limit(0), model, []).count() == 0
