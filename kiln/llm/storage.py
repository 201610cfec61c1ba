"""Intermediate tables in the shared checkpoint folder."""

from pyspark.sql import DataFrame

from kiln.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return what was written.

    This cuts the lineage as a checkpoint does, but in compressed files.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
