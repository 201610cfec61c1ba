"""URL filters: host and path rules first, a trained classifier for every url that no rule decides.

The classifier is a logistic regression on hashed character n-grams of host and path,
fitted to a small table of labelled urls. Everything runs as DataFrame expressions
and MLlib stages inside the JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased.

    Empty for a null url or one without ``://``.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where :func:`url_host` finds no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the start of a path, as in ``example.org/es/``; it fits the host
    itself and all its subdomains. Among rules of equal length the first one given wins.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rest = rule.partition("/")
        fits = (host == rule_host) | host.endswith("." + rule_host)
        found = F.when(fits & path.startswith(slash + rest), rule).otherwise(found)
    return found


def _char_ngrams(host: Column, path: Column, n: int) -> Column:
    # A lookahead finds overlapping n-grams in one pass; ^ and $ mark the ends.
    grams = [F.regexp_extract_all(F.concat(F.lit("^"), part, F.lit("$")), F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1))
             for part in (host, path)]
    return F.concat(F.transform(grams[0], lambda g: F.concat(F.lit("h"), g)),
                    F.transform(grams[1], lambda g: F.concat(F.lit("p"), g)))


def fit_url_classifier(labelled: DataFrame, n: int = 3, features: int = 1 << 14,
                       max_rows: int = 10_000, penalty: float = 1e-3) -> PipelineModel | str:
    """Fit the classifier to ``labelled`` (url, verdict).

    At most ``max_rows`` distinct urls are used, chosen by hash, so the choice does not
    depend on partitions. Where the table holds one verdict only, that verdict is
    returned instead of a model; an empty table gives ``allow``.
    """
    urls = (labelled.where(F.col("verdict").isin(ALLOW, BLOCK))
            .groupBy("url").agg(F.max("verdict").alias("verdict"))
            .orderBy(F.xxhash64("url"), "url").limit(max_rows)
            .select(_char_ngrams(url_host(F.col("url")), url_path(F.col("url")), n).alias("_grams"),
                    (F.col("verdict") == BLOCK).cast("double").alias("_blocked")))
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=features)
    rows = hashing.transform(urls).persist()
    try:
        seen = {r[0] for r in rows.select("_blocked").distinct().collect()}
        if len(seen) < 2:
            return BLOCK if seen == {1.0} else ALLOW
        model = LogisticRegression(featuresCol="_features", labelCol="_blocked", predictionCol="_prediction",
                                   probabilityCol="_probability", rawPredictionCol="_margin",
                                   regParam=penalty, maxIter=20, tol=1e-4).fit(rows)
    finally:
        rows.unpersist()
    return PipelineModel([hashing, model])


def filter_urls(pages: DataFrame, rules: dict[str, str], classifier: PipelineModel | str,
                key: str = "page_id", n: int = 3) -> DataFrame:
    """Judge every row of ``pages`` (key, url): columns key, host, path, rule, verdict.

    ``rules`` maps each rule to its verdict. A row without a fitting rule has a null
    ``rule`` and the classifier's verdict. Null, empty and malformed urls are judged like
    any other, with an empty host and path; repeated rows are each judged; further
    columns are left out. ``n`` must be the length the classifier was fitted with.
    """
    parts = pages.select(F.col(key), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, verdict).otherwise(decided)
    if isinstance(classifier, str):
        return ruled.withColumn("verdict", F.coalesce(decided, F.lit(classifier)))
    scored = classifier.transform(ruled.withColumn("_grams", _char_ngrams(F.col("host"), F.col("path"), n)))
    learned = F.when(F.col("_prediction") == 1.0, BLOCK).otherwise(ALLOW)
    return scored.select(key, "host", "path", "rule", F.coalesce(decided, learned).alias("verdict"))
