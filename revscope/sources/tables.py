"""Parquet table access by name and overwrite-only writes."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing whatever was stored there.

    Only ``path`` is touched. Spark deletes the old files before it writes the
    new ones, so the table must not be read meanwhile, and a failed write has
    to be run again.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``; any failure other than its absence propagates."""
    try:
        spark.read.schema("any string").parquet(path)  # a schema, as a table without rows tells none
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def save_version(df: DataFrame, path: str) -> None:
    """Save ``df`` as the newest version of the table at ``path``; earlier versions stay readable.

    Rows are written to a folder of their own. Only once they all are there does one
    more row in ``<path>/saves`` make it the current version, so a save that fails
    midway changes nothing for readers, and a table can be saved from its own rows.
    """
    spark, folder = df.sparkSession, uuid.uuid4().hex
    saves = f"{path}/saves"
    number = 1 + (spark.read.parquet(saves).agg(F.max("number")).first()[0] if exists(spark, saves) else 0)
    df.write.parquet(f"{path}/{folder}")
    spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1).write.mode("append").parquet(saves)


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table saved with ``save_version``."""
    folder = spark.read.parquet(f"{path}/saves").agg(F.max_by("folder", F.struct("number", "folder"))).first()[0]
    return spark.read.parquet(f"{path}/{folder}")


def read_all_versions(spark: SparkSession, path: str) -> DataFrame:
    """The rows of every version of a table saved with ``save_version``, with its ``version`` number."""
    saves = spark.read.parquet(f"{path}/saves").orderBy("number", "folder").collect()
    parts = [spark.read.parquet(f"{path}/{s.folder}").withColumn("version", F.lit(s.number)) for s in saves]
    return reduce(DataFrame.unionByName, parts)


def input_fingerprint(df: DataFrame) -> str:
    """Identify the files a DataFrame reads: paths, sizes and modification times.

    Used to tell whether a stored result was built from the same input.
    Reads only file metadata.
    """
    import hashlib

    spark = df.sparkSession
    files = sorted(df.inputFiles())
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        # No JVM gateway (for example a Spark Connect session): paths only.
        return hashlib.sha1("\n".join(files).encode("utf-8")).hexdigest()
    # One listing per folder, not one call per file.
    found = {}
    for folder in sorted({f.rpartition("/")[0] for f in files}):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder + "/"))
        for status in path.getFileSystem(conf).listStatus(path):
            found[_bare(status.getPath().toUri().toString())] = f"{status.getLen()}|{status.getModificationTime()}"
    parts = [f"{f}|{found.get(_bare(f), '')}" for f in files]
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()


def _bare(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    return path.rstrip("/")


def reads_from(df: DataFrame, path: str) -> bool:
    """True when any file ``df`` reads lies at or below ``path``."""
    root = _bare(path)
    return any(_bare(f) == root or _bare(f).startswith(root + "/") for f in df.inputFiles())


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, and lets Spark know the table's size
    and read single columns of it. Each call writes a new folder below
    ``<spark.checkpoint.dir>/revscope/materialized``, which is deleted when the
    application ends.
    """
    from revscope.session import checkpoint_root

    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/revscope/materialized/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    written = spark._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(written)
    return spark.read.parquet(path)
