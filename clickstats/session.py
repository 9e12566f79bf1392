"""Session-level helpers: input tables and the shared work folder.

Jobs that write intermediate or output tables put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), read from the session, so
every executor sees them and lineage can be cut by writing a table there.
``clickstats.workDir`` may point the work folder somewhere else on shared
storage.  Without either setting, jobs use a folder inside the session's table
warehouse, never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "clickstats.workDir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from the session's settings."""
    conf = spark.conf
    root = conf.get(WORK_DIR_CONF, None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "set spark.checkpoint.dir (or clickstats.workDir) to a folder on shared storage"
            )
        root = warehouse.rstrip("/") + "/_clickstats_work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder, set from the shared root if it has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = shared_root(spark) + "/checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/clickstats/{job}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str, *inputs: str, params: str = "") -> str:
    """A folder path keyed by the inputs' identity (path, size, modification time).

    Used for derived tables that several jobs share, such as the clean access
    table: the same inputs map to the same folder, new inputs to a new one.
    Sizes and times come from the cluster's file system API, so this holds for
    distributed storage as well as local files; a folder input counts its files.
    """
    import hashlib

    h = hashlib.sha1(params.encode())
    for p in inputs:
        h.update(p.encode())
        h.update(file_identity(spark, p).encode())
    return f"{shared_root(spark)}/clickstats/{job}/{h.hexdigest()[:20]}"


def file_identity(spark: SparkSession, path: str) -> str:
    """Total size, number of files and modification time of what is at ``path``.

    A folder's time changes when files are added or removed.  Takes the same few
    calls however many files there are."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return "missing"
    held = fs.getContentSummary(hpath)
    return f"{held.getLength()}:{held.getFileCount()}:{fs.getFileStatus(hpath).getModificationTime()}"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a data folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def unique_name(prefix: str) -> str:
    """A catalog or view name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def completed_builds(spark: SparkSession, key: str) -> list[str]:
    """Folders directly under ``key`` holding a finished write (``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(key.rstrip("/") + "/*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    return sorted(str(st.getPath().getParent().toString()) for st in found)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the cluster's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
