"""Session helpers: where jobs keep their intermediate and output tables.

Jobs write below the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh temporary folder, so tests
and notebooks work out of the box while cluster jobs never touch a machine-local
path.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Optional session setting naming a subfolder of the shared checkpoint folder for job
# tables (for example one per run). Defaults to <checkpoint dir>/loadcast.
WORK_DIR_CONF = "loadcast.workDir"
_LOCAL_ROOT: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without that setting gets one fresh temporary folder per
    application; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; a cluster session must name a shared folder for it")
    app = sc.applicationId
    if app not in _LOCAL_ROOT:
        _LOCAL_ROOT[app] = tempfile.mkdtemp(prefix="loadcast-")
        sc.setCheckpointDir(_LOCAL_ROOT[app])
    return _LOCAL_ROOT[app]


def work_root(spark: SparkSession) -> str:
    """Where jobs keep their tables: ``loadcast.workDir`` if set, else below the checkpoint folder."""
    custom = spark.conf.get(WORK_DIR_CONF, None)
    root = checkpoint_root(spark)
    return custom.rstrip("/") if custom else f"{root}/loadcast"


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, through Hadoop."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    where, fs = _hadoop_path(spark, path)
    return fs.exists(where)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the same job made."""
    where, fs = _hadoop_path(spark, path)
    fs.delete(where, True)


def _listing(spark: SparkSession, data_dir: str, tables: tuple[str, ...] | None) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of the files of the tables, all by default, down to part files."""
    root, fs = _hadoop_path(spark, data_dir)
    found = []
    for entry in fs.listStatus(root):
        if tables is None or entry.getPath().getName().split(".")[0] in tables:
            files = fs.listFiles(entry.getPath(), True)
            while files.hasNext():
                file = files.next()
                found.append((file.getPath().toString(), int(file.getLen()), int(file.getModificationTime())))
    return sorted(found)


def dataset_tag(
    spark: SparkSession, data_dir: str, follow_contents: bool = True, tables: tuple[str, ...] | None = None
) -> str:
    """A short folder name for one input directory.

    By default it changes when any file of ``tables`` (all, if not given) or the library
    version changes, so derived tables are never reused across different inputs.
    Streams use ``follow_contents=False``: their folder must stay put while new files
    arrive, since it holds the checkpoint they resume from.
    """
    from loadcast import __version__

    norm = data_dir.rstrip("/")
    listing = []
    if follow_contents:
        listing = _listing(spark, norm, tables)
    digest = hashlib.sha1(repr((norm, __version__, listing)).encode()).hexdigest()[:12]
    base = os.path.basename(norm) or "data"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for a job's tables, below the checkpoint root, per input directory and its contents."""
    return "/".join([work_root(spark), dataset_tag(spark, data_dir), *parts])


# What fitted state and models depend on.
TRAINING_TABLES = ("meter_days", "feature_levels")


def training_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for what is fitted on the training tables; it stays put while other tables change."""
    return "/".join([work_root(spark), dataset_tag(spark, data_dir, tables=TRAINING_TABLES), *parts])


def stream_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder for a stream's tables and checkpoints; stable while the source folder grows."""
    return "/".join([work_root(spark), "streams", dataset_tag(spark, source_dir, follow_contents=False), *parts])


def write_by_day(df: DataFrame, path: str, replace_days_only: bool = False) -> None:
    """Write a table partitioned by day.

    Rebalancing keeps each day in few files, and adaptive execution splits days that are
    too large for one task, whatever their keys. With ``replace_days_only`` only the
    written days' partitions are replaced; otherwise the table is.
    """
    writer = df.hint("rebalance", F.col("day")).write.mode("overwrite")
    if replace_days_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)


# Session settings for the wide meter-day exports, applied only where a session still
# has Spark's defaults:
# - generated methods above 8000 bytes are never JIT-compiled by HotSpot, so Spark's
#   documented advice is to cap them there (larger stages then run as smaller compiled
#   pieces instead of one interpreted method);
# - 109 columns exceed the default field limit of 100, which would turn off whole-stage
#   code generation and vectorised Parquet reading for the scans.
WIDE_TABLE_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": ("65535", "8000"),
    "spark.sql.codegen.maxFields": ("100", "200"),
}


# Rows go to Python workers 10,000 at a time by default; with whole documents in them, each such batch takes tens of
# megabytes several times over, outside the heap of an executor.
LONG_ROW_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", "1000")}


def _tune(spark: SparkSession, settings: dict[str, tuple[str, str]]) -> None:
    for key, (default, value) in settings.items():
        if spark.conf.get(key, default) == default:
            spark.conf.set(key, value)


def tune_for_wide_rows(spark: SparkSession) -> None:
    _tune(spark, WIDE_TABLE_SETTINGS)


def tune_for_long_rows(spark: SparkSession) -> None:
    _tune(spark, LONG_ROW_SETTINGS)
