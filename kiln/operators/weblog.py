"""Web-log benchmark operators: scans, prefix aggregation, join with top-1, link counting.

Inputs are ``rankings (pageURL, pageRank, avgDuration)``, ``uservisits (sourceIP,
destURL, visitDate, adRevenue, …)`` and crawl lines ``(file, line_no, line)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.text import links
from kiln.operators.ordered import carry_last
from kiln.session import scratch_path

# Lines per ordered block when crediting links to crawled pages; bounds the rows
# any one window task sorts, whatever the size of a single crawl file.
LINES_PER_BLOCK = 1 << 20


def scan_filter(rankings: DataFrame, min_rank: int) -> DataFrame:
    """Pages whose rank is strictly above ``min_rank`` (queries 1a–1c)."""
    return rankings.where(F.col("pageRank") > min_rank).select("pageURL", "pageRank")


def revenue_by_ip_prefix(uservisits: DataFrame, n: int) -> DataFrame:
    """Total ad revenue per first ``n`` characters of the visitor IP (queries 2a–2c).

    Aggregates partially before the shuffle, so a hot prefix costs one row per
    map task, not one per visit.
    """
    return (uservisits
            .groupBy(F.substring("sourceIP", 1, n).alias("sourceIP"))
            .agg(F.sum("adRevenue").alias("adRevenue")))


def visits_in_range(uservisits: DataFrame, lo: str, hi: str, inclusive: bool = False) -> DataFrame:
    """Visits dated strictly between ``lo`` and ``hi`` as text, or, inclusively, as dates.

    The open form compares the ``yyyy-MM-dd`` text; the closed form reads the
    text as a date and drops dates that do not read.
    """
    if inclusive:
        d = F.try_to_date(F.col("visitDate"), "yyyy-MM-dd")
        cond = d.between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi)))
    else:
        cond = (F.col("visitDate") > lo) & (F.col("visitDate") < hi)
    return uservisits.where(cond).select("sourceIP", "destURL", "adRevenue")


def revenue_by_source(rankings: DataFrame, visits: DataFrame) -> DataFrame:
    """Per visitor IP: revenue and mean page rank over visits joined to ranked pages.

    ``rankings`` is unique on pageURL, so the join never multiplies visits. Both
    sides are projected to the three columns the query needs before the shuffle;
    adaptive execution broadcasts the rankings side when it is small and splits a
    hot destination page when it is not.
    """
    r = rankings.select("pageURL", "pageRank")
    j = visits.join(r, visits["destURL"] == r["pageURL"], "inner")
    return j.groupBy("sourceIP").agg(F.sum("adRevenue").alias("totalRevenue"),
                                     F.avg("pageRank").alias("pageRank"))


def top_by_revenue(per_source: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` sources with the largest revenue, nulls last, ties to the smaller IP."""
    return per_source.orderBy(F.col("totalRevenue").desc_nulls_last(), F.col("sourceIP")).limit(k)


def top_revenue_source(rankings: DataFrame, uservisits: DataFrame, lo: str, hi: str,
                       inclusive: bool = False) -> DataFrame:
    """Queries 3a–3c: the visitor IP with the most revenue on ranked pages in a date range."""
    visits = visits_in_range(uservisits, lo, hi, inclusive)
    return top_by_revenue(revenue_by_source(rankings, visits))


def header_page(line):
    """The page a header line opens, else null.

    A header starts with 'http' and splits at single spaces into exactly five
    pieces; its first piece names the page.
    """
    pieces = F.split(line, " ", -1)
    return F.when(line.startswith("http") & (F.size(pieces) == 5), pieces.getItem(0))


def page_headers(crawl: DataFrame) -> DataFrame:
    """Crawl lines with ``page`` set on header lines and ``links`` found on every line."""
    return crawl.select("file", "line_no", header_page(F.col("line")).alias("page"),
                        links("line").alias("links"))


def extract_url_counts(crawl: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """First stage of query 4: links per (page holding them, linked address).

    Each line belongs to the last header at or before it in its file ('NONE'
    before the first): a running 'last value' per file, computed by
    :func:`kiln.operators.ordered.carry_last` so that no task sorts more than
    ``lines_per_block`` lines. The text is read once: the pages and links of
    header and link-bearing lines are stored, and all further steps read those.
    """
    spark = crawl.sparkSession
    path = scratch_path(spark, "links")
    page_headers(crawl).where(F.col("page").isNotNull() | (F.size("links") > 0)).write.parquet(path)
    ev = carry_last(spark.read.parquet(path), ["file"], "line_no", "page", "sourcePage", lines_per_block)
    credited = (ev.where(F.size("links") > 0)
                .select(F.coalesce("sourcePage", F.lit("NONE")).alias("sourcePage"),
                        F.explode("links").alias("destPage")))
    return credited.groupBy("sourcePage", "destPage").agg(F.count(F.lit(1)).alias("count"))


def page_lines(crawl: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """The lines of every crawled page as (page, line): a null line for each header, and the lines that follow it.

    Lines before the first header of their file belong to no page and are left out.
    """
    marked = crawl.select("file", "line_no", "line", header_page(F.col("line")).alias("header"))
    owned = carry_last(marked, ["file"], "line_no", "header", "page", lines_per_block)
    return owned.where("page is not null").select("page", F.when(F.col("header").isNull(), F.col("line")).alias("line"))


def url_count_totals(partial: DataFrame) -> DataFrame:
    """Second stage of query 4: total links per address over the per-page counts."""
    return partial.groupBy("destPage").agg(F.sum("count").cast("bigint").alias("totalCount"))


def script_transform(df: DataFrame, columns: list[str], command: str,
                     out_cols: list[str]) -> DataFrame:
    """Pipe ``columns`` of every row through ``command`` as tab-separated text.

    The program reads one line per row on standard input and writes tab-separated
    lines; each output line becomes a row of string columns ``out_cols``. Spark
    runs one copy of the program per partition, so the work spreads over the
    cluster like any other map stage.
    """
    cols = ", ".join(f"`{c}`" for c in columns)
    outs = ", ".join(f"`{c}` STRING" for c in out_cols)
    quoted = command.replace("\\", "\\\\").replace("'", "\\'")
    return df.sparkSession.sql(f"SELECT TRANSFORM({cols}) USING '{quoted}' AS ({outs}) FROM {{df}}", df=df)
