"""Session settings and shared work folders.

Jobs that write intermediate or published data need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and only set here when it is unset, which happens
in local test sessions.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC time stamps, adaptive execution (coalescing
# small shuffle partitions and splitting skewed join partitions at run time).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect and return the session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint directory already set
    on the context). Only a local-mode session without one gets a fresh
    temporary folder, which is then set as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="martflow-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


_work_dirs: set[str] = set()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    path = f"{shared_root(spark)}/martflow/{name}/{uuid.uuid4().hex}"
    _work_dirs.add(path)
    return path


def release_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`work_dir` gave this process, once nothing reads it any more."""
    if path not in _work_dirs:
        raise ValueError(f"not a work folder of this run: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _work_dirs.remove(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """In this block Spark removes the shuffle files of each query once it has run.

    For jobs of many steps that write what the next step reads. Otherwise the files
    of all steps stay on disk until the driver happens to collect garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one input table in a folder holding one Parquet file per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
