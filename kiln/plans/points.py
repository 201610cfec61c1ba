"""Shared readers of the ML tables: labelled points, ratings, baskets and sequences."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table

# Layout of a points feature vector: 4 binary, 4 categorical (20 values), 16 continuous.
N_FEATURES = 24
BINARY_POSITIONS = [0, 1, 2, 3]
CATEGORICAL_POSITIONS = [4, 5, 6, 7]
# Ratings before this instant train, the later ones test.
RATINGS_CUTOFF = datetime.datetime(2026, 10, 1, tzinfo=datetime.timezone.utc)


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points").select("point_id", "label", "target", "features")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").select("user_id", "item_id", "rating", "rated_at")


def rating_splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Ratings with a score, split in time: before the cutoff train, from it on test."""
    r = ratings(spark, data_dir).where(F.col("rating").isNotNull())
    cut = F.lit(RATINGS_CUTOFF)
    return r.where(F.col("rated_at") < cut), r.where(F.col("rated_at") >= cut)
