"""Session helpers: a local session for tests and tools, and shared scratch folders.

Jobs never create their own session; they take the caller's. Scratch data that
must survive an executor loss (stream checkpoints, replay files, cut lineage)
goes under ``spark.checkpoint.dir``, the shared folder the cluster names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every kiln job relies on: UTC time, adaptive execution with skew
# splitting, and ANSI-off-proof parsing through try_ functions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


_SCRATCH: list[str] = []


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "kiln", extra_conf: dict | None = None) -> SparkSession:
    """A local session with the recommended settings and the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", os.environ.get("KILN_DRIVER_MEMORY", "8g")))
    for k, v in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir``. When that is unset, the folder already
    given to ``setCheckpointDir`` is used (Spark keeps its checkpoints in a
    per-application folder below it), and failing that (a local run) a folder
    beside the warehouse, which is then made the context's checkpoint folder so
    that ``DataFrame.checkpoint`` writes there too.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not root:
        if current:
            root = current.rstrip("/").rsplit("/", 1)[0]
        else:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_kiln_checkpoints"
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    _SCRATCH.append(path)
    return path


def remove_scratch(spark: SparkSession) -> None:
    """Delete the scratch folders this process has made; results that still read them are lost."""
    while _SCRATCH:
        path = spark._jvm.org.apache.hadoop.fs.Path(_SCRATCH.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Versions:
    """A table under the shared checkpoint folder that is written again and again, as in an iteration.

    Each version may be computed from the one before, whose folder is deleted once the new one is written.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._purpose, self._last = spark, purpose, None

    def write(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self._spark, self._purpose)
        df.write.parquet(path)
        if self._last:
            old = self._spark._jvm.org.apache.hadoop.fs.Path(self._last)
            old.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(old, True)
            _SCRATCH.remove(self._last)
        self._last = path
        return self._spark.read.schema(df.schema).parquet(path)
