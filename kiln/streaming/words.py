"""Word counting over text files arriving in a watched folder."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def text_file_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Lines of each new file under ``folder`` (searched recursively), a few files per trigger, or with None all at once."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def words(lines: DataFrame, line: str = "value") -> DataFrame:
    """Words of each line: pieces between single spaces, empty pieces dropped."""
    return lines.select(F.explode(F.split(F.col(line), " ", -1)).alias("word")).where(F.col("word") != "")


def running_word_count(lines: DataFrame, line: str = "value") -> DataFrame:
    """Occurrences of each word since the start."""
    return words(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def batch_word_count(batch: DataFrame, batch_id: int, per_partition: bool = False,
                     line: str = "value") -> DataFrame:
    """Word counts of one micro-batch alone, optionally per input partition."""
    w = batch.select(F.spark_partition_id().alias("partition"), F.col(line))
    exploded = w.select("partition", F.explode(F.split(F.col(line), " ", -1)).alias("word")) \
        .where(F.col("word") != "")
    keys = ["partition", "word"] if per_partition else ["word"]
    out = exploded.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    if not per_partition:
        out = out.withColumn("partition", F.lit(None).cast("int"))
    return out.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "partition", "word", "n")


def is_triangular(n: Column, max_k: int) -> Column:
    """True when ``n = k(k+1)/2`` for a whole ``k`` from 1 to ``max_k``."""
    k = F.round((F.sqrt(n * 8 + 1) - 1) / 2).cast("bigint")
    return (k >= 1) & (k <= max_k) & ((k * (k + 1)) / 2 == n)
