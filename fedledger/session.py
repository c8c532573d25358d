"""Session helpers: the shared work folder and table loading."""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_shipped: set[str] = set()
_CHECKPOINT_KEY = "spark.checkpoint.dir"

# Narrow rows (a key and a few values) that may be sent to every executor.
BROADCAST_ROWS = 100_000


def work_dir(spark: SparkSession) -> str:
    """Shared folder for materialised intermediate tables and stream state.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a private folder of its own; a cluster session
    without it is an error, because executors could not share the files.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_KEY} to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="fedledger-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its
    lineage, for results that several later branches read."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Compute ``df`` once, count it, and broadcast it in joins only when it has
    at most ``max_rows`` rows; a larger one is joined by shuffling."""
    computed = materialize(df)
    return F.broadcast(computed) if computed.count() <= max_rows else computed


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """A name for the present content of a table: a hash over the path, size and
    modification time of its files.  No file is opened."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .load(f"{data_dir.rstrip('/')}/{name}.parquet")
    )
    seen = files.agg(
        F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha1(repr(tuple(seen)).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there.  Storage that cannot be read is an
    error, not an absent path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def create_new_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False when it is there already.  Of several callers,
    also on other machines, one gets True."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(hadoop_path.getParent())
    if files.getScheme() == "file":  # Hadoop's own local files are checked first and created later
        return spark._jvm.java.io.File(hadoop_path.toUri().getPath()).createNewFile()
    try:
        files.create(hadoop_path, False).close()
        return True
    except Py4JJavaError:
        if files.exists(hadoop_path):
            return False
        raise


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for one job's durable output on one input folder.

    It lives under the work folder and is keyed by the input folder and the
    library version, so reruns on the same input resume (append-only history,
    stream checkpoints) while a new version starts from fresh state.
    """
    from fedledger import __version__

    tag = hashlib.sha1(f"{os.path.abspath(data_dir)}|{__version__}".encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/fedledger/{tag}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of a session, once per application."""
    import fedledger

    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = os.path.dirname(os.path.abspath(fedledger.__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="fedledger-package-"), "fedledger_package")
        spark.sparkContext.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), "fedledger"))
        _shipped.add(application)
