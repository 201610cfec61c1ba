"""Full-text search over crawled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.text import ws_tokens
from kiln.session import scratch_path


def best_pages(lines: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best pages for each of many searches by BM25 (k1 = 1.2, b = 0.75).

    ``lines`` holds (page, line); a null line makes a page known without adding text to it.
    ``searches`` holds (search, n_visits), each search once. Tokens are lower-cased and
    separated by white space. Ties go to the page first by code points; a search whose
    tokens no page holds has no rows.

    Token counts per page are stored once. Only those of tokens that somebody searched for
    are joined with the searches.
    """
    spark = lines.sparkSession
    path = scratch_path(spark, "tokens")
    (lines.select("page", F.explode_outer(ws_tokens(F.lower("line"))).alias("token"))
     .groupBy("page", "token").agg(F.count("token").alias("tf")).write.parquet(path))
    counts = spark.read.parquet(path)
    lengths = counts.groupBy("page").agg(F.sum("tf").alias("length"))
    n_pages, mean = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()

    wanted = searches.select("search", "n_visits", F.explode(F.array_distinct(ws_tokens("search"))).alias("token"))
    found = counts.join(wanted.select("token").distinct(), "token", "left_semi")
    holders = found.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (F.lit(n_pages) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    part = rarity * 2.2 * F.col("tf") / (F.col("tf") + 0.3 + 0.9 * F.col("length") / F.lit(mean))
    parts = found.join(lengths, "page").join(holders, "token").select("token", "page", part.alias("part"))
    scores = (wanted.join(parts, "token").groupBy("search", "n_visits", "page")
              .agg(F.round(F.sum("part"), 6).alias("score")))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "page")
    return (scores.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("search", "n_visits", "position", "page", "score"))
