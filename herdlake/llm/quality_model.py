"""Quality scores from a factorisation machine.

A text becomes its hashed words and symbol runs, statistics of its structure,
and numeric metadata of its row. Besides one weight per feature, the machine
learns a short vector per feature; the inner products of these vectors weigh every pair of
features. By the sum-of-squares identity, all pairs are scored in time linear in the features.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.operators.partitioning import materialize, spread

BUCKETS = 1 << 10
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"  # a word, or a run of symbols


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.greatest(whole, F.lit(1)), F.lit(0.0)).cast("double")


def structure() -> dict[str, Column]:
    """Statistics of ``text`` and its ``tokens``, each between 0 and about 1."""
    text, tokens = F.col("_q.text"), F.col("_q.tokens")
    chars, n, lines = F.length(text), F.size(tokens), F.split(text, "\n")
    echoes = F.zip_with(tokens, F.slice(tokens, 3, n), lambda a, b: a == b)  # with the next but one: also finds "so. so. so."
    return {
        "length": F.least(F.log1p(chars) / 15, F.lit(1.0)),
        "empty": (n == 0).cast("double"),
        "capitals": _share(F.regexp_count(text, F.lit(r"\p{Lu}")), chars),
        "symbols": _share(F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\s.,;:'-]")), chars),
        "echoes": _share(F.size(F.filter(echoes, lambda same: same)), n),
        "variety": _share(F.size(F.array_distinct(tokens)), n),
        "token_length": F.least(_share(chars, n) / 20, F.lit(1.0)),
        "line_variety": _share(F.size(F.array_distinct(lines)), F.size(lines)),
    }


def with_features(docs: DataFrame, metadata: list[str]) -> DataFrame:
    """Rows of ``_row`` (all columns of ``docs``) and the vector ``_features``."""
    text = F.coalesce("text", F.lit(""))
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))
    rows = docs.select(F.struct("*").alias("_row"), F.struct(text.alias("text"), tokens.alias("tokens")).alias("_q"))
    known = {f"known_{name}": F.col(f"_row.{name}").isNotNull().cast("double") for name in metadata}
    values = {f"value_{name}": F.coalesce(F.log1p(F.greatest(F.col(f"_row.{name}"), F.lit(0))) / 15, F.lit(0.0)) for name in metadata}
    numbers = structure() | known | values
    rows = rows.select("_row", F.col("_q.tokens").alias("_tokens"), F.array(*numbers.values()).alias("_numbers"))
    rows = rows.select("_row", "_tokens", *(F.col("_numbers")[n].alias(f"_{name}") for n, name in enumerate(numbers)))
    rows = HashingTF(numFeatures=BUCKETS, inputCol="_tokens", outputCol="_counts").transform(rows)
    rows = Normalizer(inputCol="_counts", outputCol="_words").transform(rows)
    rows = VectorAssembler(inputCols=["_words", *(f"_{name}" for name in numbers)], outputCol="_features").transform(rows)
    return rows.select("_row", "_features")


def fit(docs: DataFrame, labels: DataFrame, key: str, metadata: list[str], per_label: int = 5000) -> FMClassificationModel | None:
    """Learn from documents whose ``key`` has a ``label`` of 0 or 1 in ``labels``; None unless both labels occur.

    ``docs`` holds ``text``, the key and the numeric columns ``metadata``. About ``per_label`` keys of each label are used, chosen by
    their hash, so the broadcast and the fitted rows are bounded. Copies of a text with one label count once, and the rows of
    the rarer label are repeated until both weigh about the same. Rows without key or label are ignored.
    """
    labels = labels.select(F.col(key).alias("_key"), F.col("label").cast("double").alias("_label"))
    labels = labels.where("_key is not null and _label in (0, 1)")
    counts = {row._label: row.n for row in labels.groupBy("_label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return None
    place = F.pmod(F.xxhash64("_key"), F.lit(1_000_000))
    chosen = [labels.where((F.col("_label") == label) & (place < 1_000_000 * per_label / n)) for label, n in counts.items()]
    chosen = chosen[0].union(chosen[1]).distinct()
    known = docs.select(F.col(key).alias("_key"), "text", *metadata).join(F.broadcast(chosen), "_key")
    rows = with_features(spread(known.where("text is not null")), metadata)
    rows = rows.select(F.xxhash64("_row.text").alias("_text"), F.col("_row._label").alias("_label"), "_features")
    rows = materialize(rows.dropDuplicates(["_text", "_label"]), "labelled-features")
    found = {row._label: row.n for row in rows.groupBy("_label").agg(F.count("*").alias("n")).collect()}
    if len(found) < 2:
        return None
    most = max(found.values())
    times = F.when(F.col("_label") == 0, round(most / found[0.0])).otherwise(round(most / found[1.0]))
    rows = rows.withColumn("_again", F.explode(F.array_repeat(F.lit(0), times)))
    machine = FMClassifier(featuresCol="_features", labelCol="_label", factorSize=8, stepSize=0.05, maxIter=40, initStd=0.05, seed=1)
    return machine.fit(rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism))


def score(docs: DataFrame, model: FMClassificationModel | None, metadata: list[str]) -> DataFrame:
    """Add ``score``, from 0 to 1: how likely a text has label 1. It replaces a column of that name.

    Null counts as the empty text, which gets a score like any other. Without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    scored = model.setFeaturesCol("_features").setProbabilityCol("_probability").transform(with_features(docs, metadata))
    return scored.select("_row.*", vector_to_array("_probability")[1].alias("_score")).drop("score").withColumnRenamed("_score", "score")
