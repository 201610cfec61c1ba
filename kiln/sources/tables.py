"""Table sources and sinks: Parquet folders, delimited text, text lines and warehouse tables."""

from __future__ import annotations

import itertools
import re
import threading
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Held while a table name is pointed at another folder, or files are moved into its folder.
_CATALOG = threading.RLock()
_VERSIONS: list[str] = []  # folders of the table versions that this process wrote

# Declared schemas of the web-log benchmark tables, in their column order.
RANKINGS_SCHEMA = T.StructType([
    T.StructField("pageURL", T.StringType()),
    T.StructField("pageRank", T.IntegerType()),
    T.StructField("avgDuration", T.IntegerType()),
])
USERVISITS_SCHEMA = T.StructType([
    T.StructField("sourceIP", T.StringType()),
    T.StructField("destURL", T.StringType()),
    T.StructField("visitDate", T.StringType()),
    T.StructField("adRevenue", T.DoubleType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("countryCode", T.StringType()),
    T.StructField("languageCode", T.StringType()),
    T.StructField("searchWord", T.StringType()),
    T.StructField("duration", T.IntegerType()),
])
CRAWL_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in its order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_delimited_table(spark: SparkSession, path: str | list[str], schema: T.StructType,
                         sep: str = ",") -> DataFrame:
    r"""Delimited text without header, quotes or escapes, typed by ``schema``.

    Every line is cut at each ``sep`` and fills the columns by position. A field is null if
    it is ``\N``, missing, or does not read as its column's type; surplus fields are dropped.
    Empty text, quotes and white space are kept.
    """
    fields = F.split("value", re.escape(sep), -1)
    return spark.read.text(path).select(*[
        F.nullif(F.get(fields, F.lit(i)), F.lit(r"\N")).try_cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)])


def read_text_lines(spark: SparkSession, path: str | list[str], recursive: bool = False,
                    relative_to: str | None = None) -> DataFrame:
    """Every line of the text files at ``path`` with its file and 0-based position.

    Spark reads a large file as several splits, in parallel. Within a split the
    lines keep their order, so a line's position is the number of lines in the
    file's earlier splits plus its rank within its split. Only line feeds end a line. The per-split counts are
    a small table (one row per split); no file is ever gathered into one task.
    With ``recursive`` the files of sub-folders are read too; with
    ``relative_to`` the file is named by its path below that folder.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive))
    file_col = F.col("_metadata.file_path")
    if relative_to is not None:
        base = relative_to.split(":", 1)[-1].rstrip("/").lstrip("/")
        file_col = F.expr(f"substring(_metadata.file_path, instr(_metadata.file_path, '{base}') + {len(base) + 1})")
        file_col = F.regexp_replace(file_col, "^/+", "")
    raw = (reader.text(path)
           .select(file_col.alias("file"),
                   F.col("_metadata.file_block_start").alias("split_start"),
                   F.monotonically_increasing_id().alias("rid"),
                   F.col("value").alias("line")))
    splits = raw.groupBy("file", "split_start").agg(F.min("rid").alias("first_rid"),
                                                   F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("file").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)))
    return (raw.join(splits, ["file", "split_start"])
            .select("file",
                    (F.col("offset") + F.col("rid") - F.col("first_rid")).alias("line_no"),
                    "line"))


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as warehouse table ``name`` and return the rows stored.

    Every version goes to a new folder, and the table is then pointed at it. Rows returned
    earlier keep their own folder, so they stay right when the table is replaced, and
    queries that store the same table at the same time don't meet.
    """
    path = _new_location(df.sparkSession, name)
    df.write.parquet(path)
    with _CATALOG:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
        df.sparkSession.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def declare_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create an empty Parquet table ``name`` with ``schema`` unless it exists.

    A table of that name with other columns or types is kept, with all its rows, as
    ``<name>_<number>``.
    """
    with _CATALOG:
        if spark.catalog.tableExists(name):
            if _same_columns(spark.table(name).schema, schema):
                return
            kept = next(k for i in itertools.count(1) if not spark.catalog.tableExists(k := f"{name}_{i}"))
            spark.sql(f"ALTER TABLE {name} RENAME TO {kept}")
        path = _new_location(spark, name)
        spark.createDataFrame([], schema).write.parquet(path)
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def insert_into(df: DataFrame, name: str) -> DataFrame:
    """Append ``df`` to declared table ``name`` by column position; return the rows it then holds.

    The rows are written beside the table first, and their files then moved into it, so
    appends at the same time keep each other's rows, and a failed one leaves none. If another
    query has replaced the table by one of another shape meanwhile, that one is kept under
    another name, as :func:`declare_table` does.
    """
    spark = df.sparkSession
    schema = spark.table(name).schema
    rows = df.select([c.cast(f.dataType).alias(f.name) for c, f in zip([df[c] for c in df.columns], schema, strict=True)])
    staged = _new_location(spark, name)
    rows.write.parquet(staged)
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(staged).getFileSystem(spark._jsc.hadoopConfiguration())
    with _CATALOG:
        declare_table(spark, name, schema)
        table = _location(spark, name)
        for file in fs.listStatus(path(staged)):
            if file.getPath().getName().startswith("part-") and not fs.rename(file.getPath(), path(table, file.getPath().getName())):
                raise OSError(f"could not move {file.getPath()} into {table}")
        fs.delete(path(staged), True)
        spark.catalog.refreshTable(name)
        return spark.read.schema(schema).parquet(table)


def _location(spark: SparkSession, name: str) -> str:
    described = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'")
    return described.first()["data_type"]


def remove_replaced(spark: SparkSession) -> None:
    """Delete the table versions this process wrote that no table shows any more.

    Results that still read them are lost, so call it once nothing does.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    conf = spark._jsc.hadoopConfiguration()
    with _CATALOG:
        shown = {path(_location(spark, t.name)).toUri().getPath() for t in spark.catalog.listTables() if not t.isTemporary}
        for version in [v for v in _VERSIONS if path(v).toUri().getPath() not in shown]:
            path(version).getFileSystem(conf).delete(path(version), True)
            _VERSIONS.remove(version)


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def _new_location(spark: SparkSession, name: str) -> str:
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _VERSIONS.append(path)
    return path


class CachedTables:
    """Named tables kept in memory, and on disk where that is full, until the block ends.

    ``with CachedTables(spark) as cached: cached.store(df, "name")`` makes ``name`` known to SQL.
    """

    def __init__(self, spark: SparkSession, level: str = "MEMORY_AND_DISK"):
        self._spark, self._level, self._names = spark, getattr(StorageLevel, level), []

    def __enter__(self) -> CachedTables:
        return self

    def __exit__(self, *_) -> None:
        while self._names:
            self._release(self._names[-1])

    def _release(self, name: str) -> None:
        self._spark.catalog.uncacheTable(name)
        self._spark.catalog.dropTempView(name)
        self._names.remove(name)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Keep ``df`` as table ``name``, in place of an earlier one of that name, and return it."""
        if name in self._names:
            self._release(name)
        df.createOrReplaceTempView(name)
        self._spark.catalog.cacheTable(name, self._level)
        self._names.append(name)
        table = self._spark.table(name)
        table.write.format("noop").mode("overwrite").save()
        return table


def materialize(df: DataFrame, level: str = "MEMORY_AND_DISK") -> DataFrame:
    """Keep ``df`` in memory or on disk (a StorageLevel name) and force it once."""
    out = df.persist(getattr(StorageLevel, level))
    out.write.format("noop").mode("overwrite").save()
    return out


def import_text_parts(spark: SparkSession, src: str, parts: int | None = None) -> DataFrame:
    """Lines of numbered part files ``part-00000`` … under ``src`` (all, or the first ``parts``)."""
    if parts is None:
        return read_text_lines(spark, src)
    paths = [f"{src.rstrip('/')}/part-{i:05d}*" for i in range(parts)]
    return read_text_lines(spark, paths)
