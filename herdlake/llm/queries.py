"""Jobs over a folder of corpus tables, for schedulers and notebooks.

Each takes (spark, folder), applies one operator with production parameters to
its whole table, and returns compact digests of the operator's results.
Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.functions.time import utc_date
from herdlake.llm import chat, language, neighbours, packing, quality, quality_model, sharding, simhash, token_counts, transducer, urls
from herdlake.operators.partitioning import materialize
from herdlake.session import scratch_path
from herdlake.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as checksums."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = transducer.encode_decode(docs, vocabulary("word_bpe_49k.json"))
    return docs.select(
        "doc_id",
        (F.octet_length("encoded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("encoded.ids", 256).alias("ids_sha256"),
        F.sha2("encoded.decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it stays."""
    return quality.judge(read_table(spark, folder, "documents"), ["doc_id"])


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of each document and the least document that it is linked to."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of them; the others are held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    third = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    docs = docs.withColumn("held_out", F.coalesce(third, F.lit(False)))
    found = language.identify(docs.drop("lang"), language.fit(docs.where("not held_out")))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted")


URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of each page's URL."""
    pages = urls.filter_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict", "template", "branch", "purity")


def latest_url_labels(rows: DataFrame) -> DataFrame:
    """Each URL labelled good or bad, with its latest ``label`` and the ``day`` it was first labelled; left out if its latest labels disagree."""
    rows = rows.where("url is not null and label in ('good', 'bad')")
    times = rows.groupBy("url", "labelled_at").agg(F.min("label").alias("label"), F.max("label").alias("other"))
    latest = F.max_by(F.struct("label", "other"), F.struct("labelled_at")).alias("latest")
    found = times.groupBy("url").agg(latest, utc_date(F.min("labelled_at")).alias("day"))
    return found.where("latest.label = latest.other").select("url", "latest.label", "day")


def labelled_urls(spark: SparkSession, folder: str, templates_path: str | None = None) -> DataFrame:
    """Judge the URLs first labelled on the last day by templates learned from all others, beside their own labels.

    The learned templates and their verdicts are written to ``templates_path``, which must not exist yet.
    """
    rows = read_table(spark, folder, "url_labels")
    known = materialize(latest_url_labels(rows), "labelled-urls")
    last = rows.where("url is not null and label in ('good', 'bad')").agg(F.max(utc_date("labelled_at"))).first()[0]
    new = F.coalesce(F.col("day") == F.lit(last), F.lit(False))
    verdicts = {"good": urls.ALLOW, "bad": urls.BLOCK}
    earlier = known.where(~new).replace(verdicts, subset="label")
    judged, templates = urls.judge_by_labels(known.where(new), earlier)
    templates.write.parquet(templates_path or scratch_path(spark, "url-templates"))
    predicted = F.when(F.col("verdict") == urls.ALLOW, "good").otherwise("bad")
    return judged.select("url", "label", "template", predicted.alias("predicted_label"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged conversation that no longer one begins with, as training text."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document: 24 shards of equal row counts, clustered by language, source and size.

    Copies of a text lie next to each other, so a group is split only where one of the 23 cuts falls into it.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "lang", "source"
    )
    dimensions = {"lang": sharding.as_number(F.col("lang")), "source": F.col("source_order"), "size": F.col("size")}
    docs = sharding.with_order(sharding.alike(docs, ["text_crc32", "size"], ["lang", "source"]), "source", "source_order")
    docs = sharding.shard(docs, dimensions, 24, [F.col("text_crc32"), F.col("doc_id")])
    return docs.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), every=20, k=20)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from four fifths of the labelled ones; the others are held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    fifth = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = read_table(spark, folder, "labels").where(~fifth).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score(docs, quality_model.fit(docs, labels, "doc_id", ["n_chars"]), ["n_chars"])
    return scored.select("doc_id", fifth.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
