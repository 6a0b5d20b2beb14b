"""Batch readers for landed NDJSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from herdlake.schema import LANDED_SUFFIX
from herdlake.streaming.readings import file_path, files_to_lines


def read_landed_folder(spark: SparkSession, root: str | list[str], suffix: str = LANDED_SUFFIX, recursive: bool = True) -> DataFrame:
    """Lines of the batch files under ``root``: path, 1-based line_number, line.

    Files are read whole and split at line ends, so blank lines are kept as
    lines (the validators reject them) and line numbers are exact. Only names
    ending with ``suffix`` are read; ``recursive`` also reads sub-folders.
    """
    reader = spark.read.format("text").option("wholetext", True).option("pathGlobFilter", f"*{suffix}")
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return files_to_lines(reader.load(root).select(file_path().alias("path"), "value"))


def list_landed_folder(spark: SparkSession, roots: str | list[str], suffix: str = LANDED_SUFFIX) -> DataFrame:
    """``path`` and ``size_bytes`` of every batch file under ``roots``, empty ones included; contents aren't read.

    Spark's readers pass over empty files, so those are taken from the storage's own listing.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", f"*{suffix}").load(roots)
    empty = []
    for root in [roots] if isinstance(roots, str) else roots:
        path = spark._jvm.org.apache.hadoop.fs.Path(root)
        listing = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while listing.hasNext():
            file = listing.next()
            if file.getLen() == 0 and file.getPath().getName().endswith(suffix):
                empty.append((file.getPath().toString(), 0))
    return files.select("path", F.col("length").alias("size_bytes")).union(spark.createDataFrame(empty, "path string, size_bytes long"))


def read_ndjson(spark: SparkSession, uri: str, schema: StructType | str) -> DataFrame:
    """One JSON object per line with a declared schema (no inference pass over the data)."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(uri)


def write_ndjson(df: DataFrame, uri: str) -> None:
    """Write one JSON object per row to a new location ``uri``, null fields written out."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(uri)
