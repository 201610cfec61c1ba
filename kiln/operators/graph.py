"""Ranking of linked pages by the link structure of a whole crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import checkpoint_root, scratch_path


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def page_rank(pairs: DataFrame, unknown: str = "NONE", damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """Links to every address and its PageRank score: page, n_in, score.

    ``pairs`` holds sourcePage and destPage, each pair once. Pairs from ``unknown`` and from an
    address to itself are no links, but their addresses are ranked. What pages without links
    pass on is spread over all pages. Scores add up to 1 and are exact to about ``tolerance``
    relative to each score. An empty table gives no rows.

    A score is proportional to one plus the damped flow of all pages that link to it, so a round
    adds the flow that went one link further. Only pages that link to others take part in the
    rounds; the scores of the rest, most of the addresses, follow from theirs at the end.
    """
    checkpoint_root(pairs.sparkSession)
    source, dest = F.col("sourcePage"), F.col("destPage")
    pages = _stored(pairs.select(F.explode(F.array(source, dest)).alias("page")).where(F.col("page") != unknown).distinct()
                    .withColumn("id", F.monotonically_increasing_id()), "pages")
    linked = pairs.where((source != unknown) & (source != dest))
    named = linked.join(pages.select(F.col("page").alias("sourcePage"), F.col("id").alias("src")), "sourcePage")
    links = _stored(named.join(pages.select(F.col("page").alias("destPage"), F.col("id").alias("dst")), "destPage")
                    .select("src", "dst"), "page-links")
    out = links.groupBy("src").agg((damping / F.count("*")).alias("share"))
    weighted = _stored(links.join(out, "src"), "weighted-links")
    inner = _stored(weighted.join(out.select(F.col("src").alias("dst")), "dst", "left_semi"), "inner-links")
    scores = out.select("src", F.lit(1.0).alias("score"), F.lit(1.0).alias("flow")).checkpoint()
    change = 1.0
    while change * damping / (1 - damping) > tolerance:
        flow = (inner.join(scores.where("flow > 0"), "src").groupBy(F.col("dst").alias("src"))
                .agg(F.sum(F.col("share") * F.col("flow")).alias("more")))
        more = F.coalesce("more", F.lit(0.0))
        scores = scores.join(flow, "src", "left").select("src", (F.col("score") + more).alias("score"), more.alias("flow")).checkpoint()
        change = scores.agg(F.max(F.col("flow") / F.col("score"))).first()[0] or 0.0
    received = weighted.join(scores, "src").groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("n_in"), F.sum(F.col("share") * F.col("score")).alias("more"))
    raw = _stored(pages.join(received, "id", "left").select("page", F.coalesce("n_in", F.lit(0)).alias("n_in"),
                                                          (1 + F.coalesce("more", F.lit(0.0))).alias("score")), "page-scores")
    total = raw.agg(F.sum("score")).first()[0] or 1.0
    return raw.withColumn("score", F.col("score") / total)
