from kiln.operators.search import best_pages
from kiln.plans import weblog
from tests.oracle import assert_same


def test_against_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same(weblog.search_results(spark, folder), folder, weblog.SEARCH_RESULTS_SQL)


def test_ties_and_searches_without_answer(spark):
    # Made-up pages and searches for the test.
    lines = spark.createDataFrame([("b", "Red red fox"), ("a", "red red FOX"), ("c", None), ("d", "hen")], "page string, line string")
    searches = spark.createDataFrame([("fox  fox", 3), ("", 1), ("cow", 2), ("hen fox", 1)], "search string, n_visits long")
    got = best_pages(lines, searches, k=2).orderBy("search", "position").collect()
    assert [(r.search, r.n_visits, r.position, r.page) for r in got] == [
        ("fox  fox", 3, 1, "a"), ("fox  fox", 3, 2, "b"), ("hen fox", 1, 1, "d"), ("hen fox", 1, 2, "a")]
    assert best_pages(lines.limit(0), searches).count() == 0
    assert best_pages(lines, searches.limit(0)).count() == 0
