import os

import pytest

from kiln.plans import weblog as P
from tests.oracle import assert_same, sql_rows


@pytest.mark.parametrize("variant", ["1a", "1b", "1c"])
def test_scan_rankings(spark, sf01, variant):
    got = P.scan_rankings(spark, sf01, variant)
    assert_same(got, sf01, P.SCAN_RANKINGS_SQL.format(min_rank=P.QUERY1_MIN_RANK[variant]))


@pytest.mark.parametrize("variant", ["2a", "2b", "2c"])
def test_ip_prefix_revenue(spark, sf01, variant):
    got = P.ip_prefix_revenue(spark, sf01, variant)
    assert_same(got, sf01, P.IP_PREFIX_REVENUE_SQL.format(n=P.QUERY2_PREFIX[variant]), digits=4)


@pytest.mark.parametrize("variant", ["3a", "3b", "3c"])
def test_top_revenue_source(spark, sf01, variant):
    got = P.top_revenue_source(spark, sf01, variant)
    assert_same(got, sf01, P.TOP_REVENUE_SOURCE_SQL.format(hi=P.QUERY3_ENDS[variant]), digits=4)


def test_top_revenue_source_between(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same(P.top_revenue_source_between_3a(spark, d), d,
                    P.TOP_REVENUE_SOURCE_BETWEEN_SQL, digits=4)


def test_url_link_counts_and_totals(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same(P.url_link_counts(spark, d), d, P.URL_LINK_COUNTS_SQL)
        assert_same(P.url_link_totals(spark, d), d, P.URL_LINK_TOTALS_SQL)


def test_url_link_counts_small_blocks(spark, sf01):
    # Blocks of three lines force pages to be carried across blocks.
    from kiln.operators.weblog import extract_url_counts
    got = extract_url_counts(P.crawl(spark, sf01), lines_per_block=3)
    assert_same(got, sf01, P.URL_LINK_COUNTS_SQL)


def test_url_link_counts_worked_case(spark):
    # Made-up crawl lines: header A, a line linking X twice, header B, a line linking X once.
    from kiln.operators.weblog import extract_url_counts
    rows = [("f", 0, "junk http://x.example/ before any header"),
            ("f", 1, "http://a.example/ 10.0.0.1 20240101000000 text/html 5"),
            ("f", 2, "see http://x.example/ and http://x.example/"),
            ("f", 3, "http://b.example/ 10.0.0.1 20240101000000 text/html 5"),
            ("f", 4, "one more http://x.example/"),
            ("g", 0, "HTTP://upper.example/ is not a link, https://y.example/), is")]
    df = spark.createDataFrame(rows, "file string, line_no long, line string")
    got = sorted(tuple(r) for r in extract_url_counts(df, lines_per_block=2).collect())
    assert got == [("NONE", "http://x.example/", 1), ("NONE", "https://y.example/),", 1),
                   ("http://a.example/", "http://a.example/", 1),
                   ("http://a.example/", "http://x.example/", 2),
                   ("http://b.example/", "http://b.example/", 1),
                   ("http://b.example/", "http://x.example/", 1)]


def test_append_query_result(spark, sf01):
    spark.sql("DROP TABLE IF EXISTS result")
    first = P.append_query_result(spark, sf01).count()
    second = P.append_query_result(spark, sf01).count()
    n = len(sql_rows(sf01, P.SCAN_RANKINGS_SQL.format(min_rank=1000)))
    assert (first, second) == (n, 2 * n)


def test_imports_are_idempotent(spark, sf01):
    for _ in range(2):
        got = {r.table_name: r.n_rows for r in P.import_weblog_tables(spark, sf01).collect()}
    want = dict(sql_rows(sf01, P.IMPORT_WEBLOG_TABLES_SQL))
    assert got == want
    for _ in range(2):
        files = P.import_crawl_text(spark, sf01)
    assert_same(files, sf01, "SELECT file, count(*), max(line_no) FROM crawl_lines GROUP BY file")


def test_transform_through_cat(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same(P.transform_through_program(spark, d), d, P.TRANSFORM_THROUGH_CAT_SQL)


def test_read_text_lines_positions(spark, tmp_dir):
    from kiln.sources.tables import read_text_lines
    lines = [f"line {i}\twith tab" if i % 7 == 0 else f"line {i}" for i in range(5000)]
    with open(os.path.join(tmp_dir, "part-00000"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(tmp_dir, "part-00001"), "w") as fh:
        fh.write("only\n\nthree\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, tmp_dir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file), {})[r.line_no] = r.line
    assert by_file["part-00000"] == dict(enumerate(lines))
    assert by_file["part-00001"] == {0: "only", 1: "", 2: "three"}


def test_transform_through_a_rewriting_program(spark, sf01):
    got = P.transform_through_program(spark, sf01, command="tr a-z A-Z")
    rows = sorted((r.file, int(r.line_no), r.line) for r in got.collect())
    want = sorted((f.upper(), n, "".join(ch.upper() if "a" <= ch <= "z" else ch for ch in line))
                  for f, n, line in sql_rows(sf01, "SELECT file, line_no, line FROM crawl_lines"))
    assert rows == want


def test_pages_carry_over_blocks_without_headers(spark):
    # Made-up crawl lines for the test.
    from kiln.operators.weblog import extract_url_counts
    rows = [("f", 0, "http://a.example/ 1 2 3 4"), ("f", 7, "x http://l.example/"),
            ("f", 20, "y http://l.example/"), ("f", 21, "http://b.example/ 1 2 3 4"),
            ("f", 40, "z http://l.example/"), ("g", 5, "w http://l.example/")]
    df = spark.createDataFrame(rows, "file string, line_no long, line string")
    for block in (1, 2, 5, 100):
        got = sorted(tuple(r) for r in extract_url_counts(df, lines_per_block=block).collect())
        assert got == [("NONE", "http://l.example/", 1), ("http://a.example/", "http://a.example/", 1),
                       ("http://a.example/", "http://l.example/", 2),
                       ("http://b.example/", "http://b.example/", 1),
                       ("http://b.example/", "http://l.example/", 1)], block


def test_import_crawl_files_names_files_below_the_root(spark, tmp_dir):
    # Made-up crawl files for the test.
    os.makedirs(os.path.join(tmp_dir, "crawl", "00"))
    os.makedirs(os.path.join(tmp_dir, "crawl", "01"))
    with open(os.path.join(tmp_dir, "crawl", "00", "part-00000"), "w") as fh:
        fh.write("http://a.example/ 1 2 3 4\n\n  spaced\tand tabbed  \n")
    with open(os.path.join(tmp_dir, "crawl", "01", "part-00001"), "w") as fh:
        fh.write("one\n")
    stats = sorted(tuple(r) for r in P.import_crawl_files(spark, tmp_dir).collect())
    assert stats == [("crawl/00/part-00000", 3, 2), ("crawl/01/part-00001", 1, 0)]
    docs = sorted(tuple(r) for r in spark.table("documents").collect())
    assert docs[2] == ("crawl/00/part-00000", 2, "  spaced\tand tabbed  ")


def test_results_stay_right_when_others_store_the_same_table(spark, sf01):
    from concurrent.futures import ThreadPoolExecutor
    first = [P.scan_rankings_1a(spark, sf01), P.ip_prefix_revenue_2a(spark, sf01)]
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda job: job(spark, sf01).count(), [P.scan_rankings_1b, P.ip_prefix_revenue_2c] * 2))
    assert_same(first[0], sf01, P.SCAN_RANKINGS_SQL.format(min_rank=1000))
    assert_same(first[1], sf01, P.IP_PREFIX_REVENUE_SQL.format(n=8), digits=4)


def test_append_keeps_all_earlier_rows(spark, sf01):
    total = P.ip_prefix_revenue_2a(spark, sf01).count()
    before = {t.name for t in spark.catalog.listTables()}
    once = P.append_query_result(spark, sf01).count()
    assert P.append_query_result(spark, sf01).count() == 2 * once
    kept = {t.name for t in spark.catalog.listTables()} - before
    assert [spark.table(t).count() for t in kept] == [total]


def test_page_traffic_report(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same(P.page_traffic_report(spark, d), d, P.PAGE_TRAFFIC_REPORT_SQL, digits=4)


def test_import_delimited_tables(spark, tmp_dir):
    # Made-up lines: a comma inside a value, surplus and missing fields, nulls and bad numbers.
    with open(tmp_dir + "/rankings.txt", "w") as fh:
        fh.write('"a",5,1\nb,c,6,2\n\\N,7\n,x,3,4,5\n')
    with open(tmp_dir + "/visits.txt", "w") as fh:
        fh.write("1.2.3.4,u,2000-01-01,0.5, agent ,,en,w,7\n")
    stats = {(r.table_name, r.column_name): (r.n_rows, r.n_null, r.n_distinct)
             for r in P.import_delimited_tables(spark, tmp_dir + "/rankings.txt", tmp_dir + "/visits.txt").collect()}
    assert len(stats) == 12 and stats["rankings", "pageURL"] == (4, 1, 3) and stats["uservisits", "countryCode"] == (1, 0, 1)
    assert {tuple(r) for r in spark.table("rankings").collect()} == {
        ('"a"', 5, 1), ("b", None, 6), (None, 7, None), ("", None, 3)}


def test_cached_queries_agree_with_the_uncached_ones(spark, odd):
    assert_same(P.cached_weblog_queries(spark, odd), odd, P.CACHED_WEBLOG_QUERIES_SQL)
    assert not any(t.name.endswith("_cached") for t in spark.catalog.listTables())
