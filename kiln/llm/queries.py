"""The operators bound to a folder of Parquet tables: each job takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import (decontaminate, html_text, lexical_search, mixing, ngram_join, permutation_index, quality, simhash,
                      suffix_dedup, url_filter, warc)
from kiln.session import scratch_path

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}

# Shares of the corpus that the languages are brought to.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url; urls that the rules decide also train the classifier."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    ruled = url_filter.filter_urls(pages.withColumnRenamed("url", "_url").select(F.col("_url").alias("page_id"),
                                                                                F.col("_url").alias("url")),
                                   URL_RULES, url_filter.ALLOW)
    labelled = ruled.where(F.col("rule").isNotNull()).select(F.col("page_id").alias("url"), "verdict")
    return url_filter.filter_urls(pages, URL_RULES, url_filter.fit_url_classifier(labelled))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the documents that the labels table calls good and not toxic."""
    return _table(spark, data_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the documents that the labels table calls toxic."""
    return _table(spark, data_dir, "labels").where("toxic = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document and whether resampling keeps it."""
    docs = _table(spark, data_dir, "documents")
    return quality.QualityFilter(docs, good_documents(spark, data_dir), toxic_documents(spark, data_dir)).judge(docs)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that belong to passages of 200 bytes or more seen elsewhere."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that belong to passages of the benchmark."""
    docs = _table(spark, data_dir, "documents")
    return decontaminate.Benchmark(docs, _table(spark, data_dir, "benchmark")).judge(docs)


def language_mixture(docs: DataFrame) -> mixing.Mixture:
    """Rates that bring the documents to the language shares; their lang column is the labelled table."""
    return mixing.Mixture(docs, docs.select("doc_id", docs["lang"].alias("domain")), LANGUAGE_SHARES)


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to take each document so that the languages reach their shares."""
    docs = _table(spark, data_dir, "documents")
    return language_mixture(docs).rates(docs)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return permutation_index.PermutationIndex(vectors).search(vectors.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records that the archives hold."""
    path = scratch_path(spark, "warc")
    warc.write_archive(_table(spark, data_dir, "pages"), path)
    return warc.read_chunks(spark, path, data=False).where("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_texts(_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
