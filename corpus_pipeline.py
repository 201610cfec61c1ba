"""Prepare the documents table for training: filter, deduplicate, decontaminate and mix it.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written as Parquet
and read again as the next stage's documents. Documents need doc_id, text, lang and n_chars;
further columns go along. Null and empty texts hold nothing to judge, repeat or match: the
quality stage decides about them like others, one row of them stays after the near copies are
dropped, and the later stages keep it. Repeated rows are near copies of one another, so one
stays. An empty table passes all stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import decontaminate, quality, simhash, suffix_dedup
from kiln.llm.queries import good_documents, language_mixture, toxic_documents
from kiln.llm.storage import stored
from kiln.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that importance resampling rejects."""
    return quality.QualityFilter(docs, good_documents(spark, data_dir), toxic_documents(spark, data_dir)).keep(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each SimHash group, of those with the smallest id.

    Ids may be missing or shared, so rows are told apart by a number stored with them.
    """
    row = max(docs.columns, key=len) + "_row"  # a name that no column has
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(rows, row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select(f"first.{row}"), row, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once from every text."""
    # The other columns travel under longer names, so that none has the name of a result.
    others = {c: f"{c}_of_document" for c in docs.columns if c not in ("doc_id", "text")}
    kept = suffix_dedup.remove_repeats(docs.withColumnsRenamed(others))
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    changed = {"text": text, "n_chars": F.coalesce(F.char_length(text), "n_chars_of_document").cast("long")}
    return kept.select(*[changed.get(c, F.col(others.get(c, c))).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontaminate.Benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).clean(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's tokens and the rate at which to repeat it, in place of columns of these names."""
    return language_mixture(docs).rates(docs, *[c for c in docs.columns if c not in ("tokens", "rate")])


STAGES = [
    ("quality classifier", keep_good),
    ("simhash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix_languages),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
