"""Session helpers: where jobs write their tables, and bounded broadcasts.

Jobs that write tables (clean index, trade table, report exports, streaming
state) put them under the shared folder the cluster names in
``spark.checkpoint.dir``.  That setting is read from the session; only when it
is unset (a local test session) is a private folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from the session.  Only a local session without one gets a private
    folder; on a cluster a missing ``spark.checkpoint.dir`` is an error, since a
    machine-local folder would not be shared by the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="moodlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/moodlens/{name}-{uuid.uuid4().hex[:12]}"


# Shuffle files otherwise stay on the executors' disks until the driver collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Ten thousand long texts in one batch would be held several times over by a Python worker and its executor.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
WHILE_WRITING = {SHUFFLE_CLEANUP: "true", BATCH_BYTES: "8m"}
_WRITTEN: dict[str, str] = {}


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` stored once as Parquet in a fresh shared folder, and read back.

    Cuts the lineage: what follows reads the stored rows instead of computing
    them again, also after an executor is lost.  Shuffle files that the rows
    needed go when they are stored.  Python tasks get the rows in batches of a few
    MB, however long the texts are.
    """
    folder = fresh_folder(spark, name)
    before = {key: spark.conf.get(key) for key in WHILE_WRITING}
    for key, value in WHILE_WRITING.items():
        spark.conf.set(key, value)
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    _WRITTEN[folder.rsplit("/", 1)[-1]] = folder
    return spark.read.schema(df.schema).parquet(folder)


def discard(spark: SparkSession, *tables: DataFrame) -> None:
    """Remove tables of ``written`` that nothing will read again; other data are never touched."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for table in tables:
        for name in {file.rsplit("/", 2)[-2] for file in table.inputFiles()}.intersection(_WRITTEN):
            path = jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(name))
            path.getFileSystem(conf).delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def table_state(spark: SparkSession, path: str) -> tuple[int, int]:
    """A stamp of a Parquet table's files: it changes when a file is added, removed or written anew."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = spark.read.parquet(path).select(file.alias("file")).distinct()
    return tuple(files.agg(F.count("*"), F.coalesce(F.sum(F.col("file").cast("decimal(38,0)")), F.lit(0))).first())


# A dimension keyed by calendar date has at most one row per day; this bound
# (about 270 years of days) is far above any real index and far below what a
# broadcast can carry.
MAX_DAY_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` after checking its row count, else ``df`` unchanged.

    The count is an action on a small table; above the bound the join falls
    back to a shuffle join planned by Catalyst and adaptive execution.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Tasks that run Python (``mapInPandas``, ``applyInPandas``) unpickle functions
    that refer to this package; the package is zipped and added with
    ``addPyFile`` so every executor receives it.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="moodlens-pyfiles-"), "moodlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)
