"""Web-log benchmark jobs: import, scan, aggregate, join and link-count queries.

Queries 1–3 store their answer as warehouse table ``result``; query 4 stores
``url_counts_partial`` and ``url_counts_total``. Each job returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators import graph, search
from kiln.operators import weblog as ops
from kiln.sources.tables import (CRAWL_SCHEMA, RANKINGS_SCHEMA, USERVISITS_SCHEMA, CachedTables, conform, declare_table,
                                 insert_into, read_delimited_table, read_table, read_text_lines, store_table)
from kiln.sources.web_archives import read_html_pages

QUERY3_START = "1980-01-01"
QUERY3_ENDS = {"3a": "1980-04-01", "3b": "1983-01-01", "3c": "2010-01-01"}
QUERY1_MIN_RANK = {"1a": 1000, "1b": 100, "1c": 10}
QUERY2_PREFIX = {"2a": 8, "2b": 10, "2c": 12}

RESULT1_SCHEMA = T.StructType([T.StructField("pageURL", T.StringType()),
                               T.StructField("pageRank", T.IntegerType())])


def rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "rankings"), RANKINGS_SCHEMA)


def uservisits(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "uservisits"), USERVISITS_SCHEMA)


def crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "crawl_lines"), CRAWL_SCHEMA)


# --- imports -----------------------------------------------------------------

def import_weblog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rankings and uservisits as warehouse tables; one row per table with its size."""
    counts = []
    for name, df in (("rankings", rankings(spark, data_dir)),
                     ("uservisits", uservisits(spark, data_dir))):
        stored = store_table(df, name)
        counts.append(stored.agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(name).alias("table_name"), "n_rows"))
    return counts[0].unionByName(counts[1])


def import_delimited_tables(spark: SparkSession, rankings_path: str, uservisits_path: str) -> DataFrame:
    """Store both tables from comma-delimited text; one row per column with its rows, nulls and distinct values."""
    stats = []
    for name, path, schema in (("rankings", rankings_path, RANKINGS_SCHEMA),
                               ("uservisits", uservisits_path, USERVISITS_SCHEMA)):
        stored = store_table(read_delimited_table(spark, path, schema), name)
        columns = [F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_rows"),
                            F.count_if(F.col(c).isNull()).alias("n_null"),
                            F.count_distinct(F.col(c)).alias("n_distinct")) for c in stored.columns]
        stats.append(stored.agg(F.array(*columns).alias("c")).select(F.lit(name).alias("table_name"), F.inline("c")))
    return stats[0].unionByName(stats[1])


def import_warc_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store address and text of every HTML page in the crawl's web archives as table ``html_pages``."""
    return store_table(read_html_pages(read_table(spark, data_dir, "web_archives")), "html_pages")


def import_crawl_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the crawl lines table as warehouse table ``documents``; one row per file."""
    return _document_stats(store_table(crawl(spark, data_dir), "documents"))


def import_crawl_files(spark: SparkSession, root: str) -> DataFrame:
    """Copy the crawl's text files under ``root`` into warehouse table ``documents``.

    Every line is kept with its file (the path below ``root``) and 0-based
    position; returns one row per file with its line count and last position.
    """
    lines = read_text_lines(spark, root, recursive=True, relative_to=root)
    return _document_stats(store_table(conform(lines, CRAWL_SCHEMA), "documents"))


def _document_stats(stored: DataFrame) -> DataFrame:
    return stored.groupBy("file").agg(F.count(F.lit(1)).alias("n_lines"),
                                      F.max("line_no").alias("max_line_no"))


# --- query 1 -------------------------------------------------------------------

def scan_rankings(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    out = ops.scan_filter(rankings(spark, data_dir), QUERY1_MIN_RANK[variant])
    return store_table(out, "result")


def scan_rankings_1a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages ranked strictly above 1000, stored as table ``result``."""
    return scan_rankings(spark, data_dir, "1a")


def scan_rankings_1b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages ranked strictly above 100, stored as table ``result``."""
    return scan_rankings(spark, data_dir, "1b")


def scan_rankings_1c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages ranked strictly above 10, stored as table ``result``."""
    return scan_rankings(spark, data_dir, "1c")


def append_query_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append query 1a's rows to table ``result`` by position; return the whole table.

    The table is declared when absent. A ``result`` table of another shape, left by a query 2
    or 3 run, is first kept under another name.
    """
    declare_table(spark, "result", RESULT1_SCHEMA)
    rows = ops.scan_filter(rankings(spark, data_dir), QUERY1_MIN_RANK["1a"])
    return insert_into(rows, "result")


SCAN_RANKINGS_SQL = "SELECT pageURL, pageRank FROM rankings WHERE pageRank > {min_rank}"

# --- query 2 -------------------------------------------------------------------

def ip_prefix_revenue(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    out = ops.revenue_by_ip_prefix(uservisits(spark, data_dir), QUERY2_PREFIX[variant])
    return store_table(out, "result")


def ip_prefix_revenue_2a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad revenue per 8-character visitor-IP prefix, stored as table ``result``."""
    return ip_prefix_revenue(spark, data_dir, "2a")


def ip_prefix_revenue_2b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad revenue per 10-character visitor-IP prefix, stored as table ``result``."""
    return ip_prefix_revenue(spark, data_dir, "2b")


def ip_prefix_revenue_2c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad revenue per 12-character visitor-IP prefix, stored as table ``result``."""
    return ip_prefix_revenue(spark, data_dir, "2c")


IP_PREFIX_REVENUE_SQL = """
SELECT substr(sourceIP, 1, {n}) AS sourceIP, sum(adRevenue) AS adRevenue
FROM uservisits GROUP BY 1
"""

# --- query 3 -------------------------------------------------------------------

def top_revenue_source(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    top = ops.top_revenue_source(rankings(spark, data_dir), uservisits(spark, data_dir),
                                 QUERY3_START, QUERY3_ENDS[variant])
    stored = store_table(top.select("sourceIP", F.col("totalRevenue").alias("adRevenue"),
                                    "pageRank"), "result")
    return stored.select("sourceIP", F.col("adRevenue").alias("totalRevenue"), "pageRank")


def top_revenue_source_3a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-revenue visitor IP over ranked pages visited in (1980-01-01, 1980-04-01)."""
    return top_revenue_source(spark, data_dir, "3a")


def top_revenue_source_3b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-revenue visitor IP over ranked pages visited in (1980-01-01, 1983-01-01)."""
    return top_revenue_source(spark, data_dir, "3b")


def top_revenue_source_3c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-revenue visitor IP over ranked pages visited in (1980-01-01, 2010-01-01)."""
    return top_revenue_source(spark, data_dir, "3c")


def top_revenue_source_between_3a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query 3a with a closed date range, read as dates: [1980-01-01, 1980-04-01]."""
    top = ops.top_revenue_source(rankings(spark, data_dir), uservisits(spark, data_dir),
                                 QUERY3_START, QUERY3_ENDS["3a"], inclusive=True)
    return top.select("sourceIP", "totalRevenue", F.col("pageRank").alias("avgPageRank"))


TOP_REVENUE_SOURCE_SQL = """
SELECT uv.sourceIP, sum(uv.adRevenue) AS totalRevenue, avg(r.pageRank) AS pageRank
FROM rankings r JOIN uservisits uv ON r.pageURL = uv.destURL
WHERE uv.visitDate > '1980-01-01' AND uv.visitDate < '{hi}'
GROUP BY uv.sourceIP
ORDER BY totalRevenue DESC NULLS LAST, uv.sourceIP LIMIT 1
"""

TOP_REVENUE_SOURCE_BETWEEN_SQL = """
SELECT uv.sourceIP, sum(uv.adRevenue) AS totalRevenue, avg(r.pageRank) AS avgPageRank
FROM rankings r JOIN uservisits uv ON r.pageURL = uv.destURL
WHERE try_strptime(uv.visitDate, '%Y-%m-%d')::DATE BETWEEN DATE '1980-01-01' AND DATE '1980-04-01'
GROUP BY uv.sourceIP
ORDER BY totalRevenue DESC NULLS LAST, uv.sourceIP LIMIT 1
"""

# --- query 4 -------------------------------------------------------------------

def url_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links per (crawled page, linked address), stored as table ``url_counts_partial``."""
    return store_table(ops.extract_url_counts(crawl(spark, data_dir)), "url_counts_partial")


def url_link_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times each address is linked over the whole crawl, stored as ``url_counts_total``."""
    partial = url_link_counts(spark, data_dir)
    return store_table(ops.url_count_totals(partial), "url_counts_total")


def crawl_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming links and PageRank score of every crawled or linked address."""
    return graph.page_rank(url_link_counts(spark, data_dir).select("sourcePage", "destPage"))


def search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matching crawled pages for every search that led visitors to the site."""
    searches = (uservisits(spark, data_dir).where("searchWord is not null").groupBy(F.lower("searchWord").alias("search"))
                .agg(F.count(F.lit(1)).alias("n_visits")))
    return search.best_pages(ops.page_lines(crawl(spark, data_dir)), searches)


def page_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank, visits, visitors, revenue and incoming links of every address of the web log."""
    visits = uservisits(spark, data_dir).groupBy(F.col("destURL").alias("page")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.count_distinct("sourceIP").alias("n_visitors"), F.sum("adRevenue").alias("revenue"))
    links = ops.url_count_totals(ops.extract_url_counts(crawl(spark, data_dir))).select(
        F.col("destPage").alias("page"), F.col("totalCount").alias("n_links"))
    ranked = rankings(spark, data_dir).select(F.col("pageURL").alias("page"), "pageRank")
    return ranked.join(visits, "page", "full").join(links, "page", "full").select(
        "page", "pageRank", F.coalesce("n_visits", F.lit(0)).alias("n_visits"),
        F.coalesce("n_visitors", F.lit(0)).alias("n_visitors"), "revenue", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def cached_weblog_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total of each benchmark query, all run on in-memory copies of the three input tables."""
    found = []

    def add(query: str, result: DataFrame, value: str) -> None:
        row = result.agg(F.count(F.lit(1)), F.sum(F.col(value).cast("double"))).first()
        found.append((query, *row))

    with CachedTables(spark) as cached:
        pages = cached.store(rankings(spark, data_dir), "rankings_cached")
        visits = cached.store(uservisits(spark, data_dir), "uservisits_cached")
        lines = cached.store(crawl(spark, data_dir), "documents_cached")
        for query, least in QUERY1_MIN_RANK.items():
            add(query, cached.store(ops.scan_filter(pages, least), "result_cached"), "pageRank")
        for query, length in QUERY2_PREFIX.items():
            add(query, cached.store(ops.revenue_by_ip_prefix(visits, length), "result_cached"), "adRevenue")
        for query, end in QUERY3_ENDS.items():
            top = ops.top_revenue_source(pages, visits, QUERY3_START, end)
            add(query, cached.store(top, "result_cached"), "totalRevenue")
        partial = cached.store(ops.extract_url_counts(lines), "url_counts_partial_cached")
        add("4", cached.store(ops.url_count_totals(partial), "url_counts_total_cached"), "totalCount")
    return spark.createDataFrame(found, "query string, n_rows long, total double")


URL_LINK_TOTALS_SQL = r"""
SELECT destPage, count(*)::BIGINT AS totalCount
FROM (SELECT unnest(regexp_extract_all(line, 'https?://\S+')) AS destPage FROM crawl_lines)
GROUP BY destPage
"""

PAGE_TRAFFIC_REPORT_SQL = f"""
WITH v AS (SELECT destURL AS page, count(*) AS n_visits, count(DISTINCT sourceIP) AS n_visitors, sum(adRevenue) AS revenue
           FROM uservisits GROUP BY destURL),
l AS ({URL_LINK_TOTALS_SQL}),
p AS (SELECT pageURL AS page FROM rankings UNION SELECT page FROM v UNION SELECT destPage FROM l)
SELECT p.page, r.pageRank, coalesce(v.n_visits, 0) AS n_visits, coalesce(v.n_visitors, 0) AS n_visitors, v.revenue,
       coalesce(l.totalCount, 0) AS n_links
FROM p LEFT JOIN rankings r ON r.pageURL = p.page LEFT JOIN v ON v.page = p.page LEFT JOIN l ON l.destPage = p.page
"""

URL_LINK_COUNTS_SQL = r"""
WITH h AS (
  SELECT file, line_no, line,
         CASE WHEN starts_with(line, 'http') AND len(string_split(line, ' ')) = 5
              THEN string_split(line, ' ')[1] END AS page
  FROM crawl_lines),
o AS (
  SELECT file, line_no, line,
         coalesce(last_value(page IGNORE NULLS) OVER (PARTITION BY file ORDER BY line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'NONE') AS sourcePage
  FROM h)
SELECT sourcePage, destPage, count(*)::BIGINT AS count
FROM (SELECT sourcePage, unnest(regexp_extract_all(line, 'https?://\S+')) AS destPage FROM o)
GROUP BY sourcePage, destPage
"""

SEARCH_RESULTS_SQL = r"""
WITH h AS (
  SELECT file, line_no, line, CASE WHEN starts_with(line, 'http') AND len(string_split(line, ' ')) = 5
                                   THEN string_split(line, ' ')[1] END AS header
  FROM crawl_lines),
o AS (SELECT header, line, last_value(header IGNORE NULLS) OVER (PARTITION BY file ORDER BY line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS page FROM h),
t AS (SELECT page, unnest(regexp_extract_all(lower(line), '\S+')) AS token FROM o WHERE header IS NULL AND page IS NOT NULL),
p AS (SELECT page, count(token) AS len FROM (SELECT page, token FROM t UNION ALL SELECT header, NULL FROM o WHERE header IS NOT NULL)
      GROUP BY page),
c AS (SELECT count(*) AS n, avg(len) AS mean FROM p),
f AS (SELECT page, token, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df FROM t GROUP BY page, token),
s AS (SELECT lower(searchWord) AS search, count(*) AS n_visits FROM uservisits WHERE searchWord IS NOT NULL GROUP BY 1),
w AS (SELECT DISTINCT search, n_visits, unnest(regexp_extract_all(search, '\S+')) AS token FROM s),
r AS (SELECT search, n_visits, page,
             round(sum(ln(1 + (n - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) * 2.2::DOUBLE * tf
                       / (tf + 0.3::DOUBLE + 0.9::DOUBLE * len / mean)), 6) AS score
      FROM w JOIN f USING (token) JOIN p USING (page), c GROUP BY search, n_visits, page)
SELECT search, n_visits, row_number() OVER (PARTITION BY search ORDER BY score DESC, page)::INT AS position, page, score
FROM r QUALIFY position <= 10
"""

CACHED_WEBLOG_QUERIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{query}' AS query, count(*) AS n_rows, sum({value})::DOUBLE AS total FROM ({sql})"
    for query, value, sql in (
        *[(q, "pageRank", SCAN_RANKINGS_SQL.format(min_rank=n)) for q, n in QUERY1_MIN_RANK.items()],
        *[(q, "adRevenue", IP_PREFIX_REVENUE_SQL.format(n=n)) for q, n in QUERY2_PREFIX.items()],
        *[(q, "totalRevenue", TOP_REVENUE_SOURCE_SQL.format(hi=end)) for q, end in QUERY3_ENDS.items()],
        ("4", "totalCount", URL_LINK_TOTALS_SQL)))

# --- script transform ----------------------------------------------------------

def transform_through_program(spark: SparkSession, data_dir: str,
                              command: str = "cat") -> DataFrame:
    """Pipe (file, line_no, line) of every crawl line through ``command``.

    The program's tab-separated output comes back as string columns
    ``file``, ``line_no`` and ``line``; the last column keeps any further tabs,
    so with ``cat`` every line returns unchanged.
    """
    return ops.script_transform(crawl(spark, data_dir), ["file", "line_no", "line"], command,
                                ["file", "line_no", "line"])

IMPORT_WEBLOG_TABLES_SQL = """
SELECT 'rankings' AS table_name, count(*) AS n_rows FROM rankings
UNION ALL SELECT 'uservisits', count(*) FROM uservisits
"""

TRANSFORM_THROUGH_CAT_SQL = "SELECT file, CAST(line_no AS VARCHAR) AS line_no, line FROM crawl_lines"
