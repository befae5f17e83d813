"""Where jobs put the files they write when the caller names no location.

Output goes below the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh folder of its own.
"""

import logging
import tempfile
import uuid

from pyspark.sql import Observation, SparkSession

log = logging.getLogger(__name__)


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="shelfspark-")
    sc.setCheckpointDir(root)
    log.info("no spark.checkpoint.dir set; using %s for this local session", root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A location no earlier run has used, below the work root."""
    return f"{work_root(spark)}/shelfspark/{name}-{uuid.uuid4().hex}"


# Locations this process created; only these may be replaced later in the same run.
_MADE_HERE: set[str] = set()


def claim(spark: SparkSession, path: str) -> None:
    _MADE_HERE.add(qualified(spark, path))


def made_here(spark: SparkSession, path: str) -> bool:
    return qualified(spark, path) in _MADE_HERE


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made; any other path is refused."""
    if not made_here(spark, path):
        raise ValueError(f"{path} was not made by this run")
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def observed(observation: Observation, name: str) -> int:
    """A count taken while a write ran; 0 where the input had no partition, so that nothing was observed."""
    try:
        return int((observation.get or {}).get(name) or 0)
    except Exception:
        return 0


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Hadoop's file system API (any scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme and authority added), for comparing locations."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")
