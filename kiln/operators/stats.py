"""Statistics over vector columns and categories: summaries, correlations, chi-square tests.

Vectors are ``array<double>`` columns of a fixed length ``d``. The d×d results
(correlations) are model-sized and assembled on the driver; the data never is.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.stats import chi2_sf
from kiln.operators.ordered import count_before, global_positions
from kiln.session import scratch_path

SUMMARY_METRICS = ["count", "mean", "variance", "min", "max", "numNonZeros", "normL1", "normL2"]


def column_summary(df: DataFrame, features: str) -> DataFrame:
    """Per position: count, mean, sample variance, min, max, non-zeros, L1 and L2 norms.

    One pass of MLlib's Summarizer, an aggregate that merges per-partition
    summaries; vectors of another length fail the job.
    """
    vec = array_to_vector(F.col(features))
    s = df.select(Summarizer.metrics(*SUMMARY_METRICS).summary(vec).alias("s"))
    arrays = s.select(
        F.col("s.count").alias("count"),
        *[vector_to_array(F.col(f"s.{m}")).alias(m) for m in SUMMARY_METRICS if m != "count"])
    zipped = arrays.select("count", F.posexplode(F.arrays_zip(
        "mean", "variance", "min", "max", "numNonZeros", "normL1", "normL2")).alias("feature", "z"))
    return zipped.select(
        F.col("feature").cast("int"), F.col("count").cast("bigint"),
        F.col("z.mean").alias("mean"), F.col("z.variance").alias("variance"),
        F.col("z.min").alias("min"), F.col("z.max").alias("max"),
        F.col("z.numNonZeros").cast("bigint").alias("nonzeros"),
        F.col("z.normL1").alias("norm_l1"), F.col("z.normL2").alias("norm_l2"))


def mean_ranks(df: DataFrame, features: str) -> DataFrame:
    """Rows of ``features`` with each value replaced by its rank at its position, ties averaged.

    Ranks come from the distinct values and their counts, so equal values never meet in one
    task. Values that a thousandth of the rows share are at most a thousand per position:
    their ranks are broadcast, the others joined.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "features")
    df.select(F.monotonically_increasing_id().alias("_row"), F.col(features).alias("_x")).write.parquet(path)
    rows = spark.read.parquet(path)
    cells = rows.select("_row", F.posexplode("_x").alias("_at", "_value"))
    counts = cells.groupBy("_at", "_value").agg(F.count(F.lit(1)).alias("_n"))
    placed = global_positions(counts, [F.col("_at"), F.col("_value")], out="_place")
    ranks = count_before(placed, ["_at"], "_place", F.col("_n"), "_before").select(
        "_at", "_value", "_n", (F.col("_before") + (F.col("_n") + 1) / 2).alias("_rank"))
    often = F.col("_n") * 1000 >= rows.count()
    common = F.broadcast(ranks.where(often).drop("_n"))
    ranked = cells.join(common, ["_at", "_value"]).unionByName(
        cells.join(common, ["_at", "_value"], "left_anti").join(ranks.where(~often).drop("_n"), ["_at", "_value"]))
    in_order = F.array_sort(F.collect_list(F.struct("_at", "_rank")))
    return ranked.groupBy("_row").agg(F.transform(in_order, lambda c: c["_rank"]).alias(features))


def correlation_matrix(df: DataFrame, features: str, method: str = "pearson") -> DataFrame:
    """Correlation between every ordered pair of positions as rows ``(i, j, r)``.

    Pearson, or Spearman as Pearson over :func:`mean_ranks`. A position with zero
    variance gives null correlations, also with itself.
    """
    spark = df.sparkSession
    if method == "spearman":
        df = mean_ranks(df, features)
    vec = df.select(array_to_vector(F.col(features)).alias("v")).persist()
    m = Correlation.corr(vec, "v").head()[0].toArray()
    d = m.shape[0]
    spread = vec.select(Summarizer.metrics("min", "max").summary(F.col("v")).alias("s")).select("s.*").first()
    vec.unpersist()
    varies = [lo < hi for lo, hi in zip(spread["min"], spread["max"])]
    rows = [(i, j, float(m[i, j]) if varies[i] and varies[j] and not math.isnan(m[i, j]) else None)
            for i in range(d) for j in range(d)]
    return spark.createDataFrame(rows, "i int, j int, r double")


def independence_statistic(cells: DataFrame, group: list[str], row: str, col: str,
                           weight: str) -> DataFrame:
    """Pearson chi-square of contingency tables given as their non-empty cells.

    Per ``group`` (one table per group; no grouping gives one table): the
    statistic over the full r×c grid of observed categories, empty cells
    included, from sum((O-E)²/E) = N·sum(O²/(R·C)) - N over the non-empty cells
    alone, and dof = (r-1)(c-1). The grid is never materialized; cells join
    their row and column totals, which are aggregates of the cells.
    """
    g = [F.col(c) for c in group]
    rows = cells.groupBy(*group, row).agg(F.sum(weight).alias("_R"))
    cols = cells.groupBy(*group, col).agg(F.sum(weight).alias("_C"))
    j = cells.join(rows, [*group, row]).join(cols, [*group, col])
    per = j.groupBy(*group).agg(
        F.sum(F.col(weight) * F.col(weight) / (F.col("_R") * F.col("_C"))).alias("_s"),
        F.sum(weight).alias("_N"))
    n_rows = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_r"))
    n_cols = cols.groupBy(*group).agg(F.count(F.lit(1)).alias("_c"))
    if group:
        per = per.join(n_rows, group).join(n_cols, group)
    else:
        per = per.withColumn("_r", n_rows.scalar()).withColumn("_c", n_cols.scalar())
    stat = F.col("_N") * F.col("_s") - F.col("_N")
    dof = ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("int")
    return per.select(*g, F.greatest(stat, F.lit(0.0)).alias("statistic"), dof.alias("dof"))


_chi2_udf = F.udf(lambda statistic, dof: chi2_sf(statistic, dof), T.DoubleType())


def with_p_value(df: DataFrame) -> DataFrame:
    """Add ``p_value``, the chi-square upper tail at (statistic, dof), to an aggregated result."""
    return df.withColumn("p_value", _chi2_udf(F.col("statistic"), F.col("dof")))


def chi_square_features(df: DataFrame, features: str, label: str, positions: list[int]) -> DataFrame:
    """Chi-square independence test of each listed feature position against the label."""
    labelled = df.where(F.col(label).isNotNull())
    exploded = labelled.select(F.col(label).alias("_label"), F.posexplode(
        F.array(*[F.struct(F.lit(p).alias("feature"), F.col(features)[p].alias("value"))
                  for p in positions])).alias("_k", "_fv"))
    cells = (exploded.select(F.col("_fv.feature").alias("feature"),
                             F.col("_fv.value").alias("value"), "_label")
             .groupBy("feature", "value", "_label").agg(F.count(F.lit(1)).cast("double").alias("n")))
    stats = independence_statistic(cells, ["feature"], "value", "_label", "n")
    return with_p_value(stats).select("feature", "statistic", "dof", "p_value")


def chi_square_gof(df: DataFrame, category: Column) -> DataFrame:
    """Goodness of fit of counts per category against the uniform distribution."""
    counts = (df.select(category.alias("_cat")).where(F.col("_cat").isNotNull())
              .groupBy("_cat").agg(F.count(F.lit(1)).cast("double").alias("o")))
    agg = counts.agg(F.count(F.lit(1)).alias("k"), F.sum("o").alias("N"),
                     F.sum(F.col("o") * F.col("o")).alias("s2"))
    e = F.col("N") / F.col("k")
    stat = F.col("s2") / e - F.col("N")
    out = agg.select(F.col("k").alias("n_categories"), F.greatest(stat, F.lit(0.0)).alias("statistic"),
                     (F.col("k") - 1).cast("int").alias("dof"))
    return with_p_value(out)


def chi_square_independence(df: DataFrame, row: Column, col: Column) -> DataFrame:
    """Independence test between two categorical columns over all rows where both are set."""
    cells = (df.select(row.alias("_row"), col.alias("_col"))
             .where(F.col("_row").isNotNull() & F.col("_col").isNotNull())
             .groupBy("_row", "_col").agg(F.count(F.lit(1)).cast("double").alias("n")))
    return with_p_value(independence_statistic(cells, [], "_row", "_col", "n"))
