"""Replaying stored tables as streams, and replay-safe sinks.

A table arrives as files under a shared folder, one folder per source, and is read
with ``readStream`` as it grows. Sinks write each micro-batch into a folder named by its batch id, replacing what a
failed attempt of the same batch left, so a replayed batch never counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class Replay:
    """A table that arrives range by range of ``order``, each source's rows in a folder of their own.

    The rows are cut into up to ``chunks`` consecutive ranges, by approximate quantiles. A range is
    written by as many tasks as Spark likes, and only once the ranges before it were read, so
    no micro-batch holds rows that come after those of a later one. An empty table arrives as
    one empty source.
    """

    def __init__(self, df: DataFrame, source_col: str, order: str, chunks: int, root: str, rel_error: float = 0.001):
        self._df, self._source, self._order, self._root = df, source_col, order, root
        bounds = sorted(set(df.approxQuantile(order, [i / chunks for i in range(1, chunks)], rel_error)))
        self._edges = list(zip([None, *bounds], [*bounds, None]))
        values = [r[0] for r in df.select(source_col).distinct().orderBy(source_col).collect()]
        self.folders = [f"{root}/{source_col}={v}" for v in values or [0]]
        for folder in self.folders:
            df.drop(source_col).limit(0).write.mode("append").parquet(folder)

    def streams(self) -> list[DataFrame]:
        """One streaming DataFrame per source."""
        schema = self._df.drop(self._source).schema
        return [self._df.sparkSession.readStream.schema(schema).parquet(f) for f in self.folders]

    def run(self, *starts: Callable[[], StreamingQuery]) -> None:
        """Let each range arrive, then start every query in turn and wait until it has read all there is.

        The queries must keep a checkpoint, from which each start goes on.
        """
        for low, high in self._edges:
            rows = self._df
            if low is not None:
                rows = rows.where(F.col(self._order) > low)
            if high is not None:
                rows = rows.where(F.col(self._order) <= high)
            rows.write.mode("append").partitionBy(self._source).parquet(self._root)
            for start in starts:
                run_to_end(start())


def batch_folder_sink(path: str):
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<id>``, replacing it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def partitions_for(spark: SparkSession, amount: int, share: int) -> int:
    """Partitions that hold about ``share`` of ``amount`` each, but no more than the session shuffles into."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), amount // share + 1)


def start_with_state(spark: SparkSession, partitions: int, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query whose state is kept in ``partitions`` parts.

    Every micro-batch loads and saves each part, even an empty one. A query takes the session's
    settings as it starts and keeps this one in its checkpoint, so the session gets its own back at once.
    """
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        return start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop; raise the query's error if it failed."""
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """All rows a batch-folder sink has written, with their ``batch_id``."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row of the latest batch that updated it (aggregated map-side)."""
    others = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])
