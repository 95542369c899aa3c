"""Reading sources with declared schemas and publishing tables.

Paths are always arguments. Intermediate tables that a job writes for itself go
under the session's shared checkpoint folder (``spark.checkpoint.dir``), never a
machine-local temporary folder, so that they survive the loss of an executor.

A published table is a folder with one subfolder for each version. Spark marks a
version complete when its write ends, and readers take the newest complete one, so a
write that fails leaves the table as it was. Earlier versions stay for those who still
read them; leave their removal to the storage's retention rules.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.sources.schemas import SCHEMAS


def load_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw source stored as ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A session without one gets a fresh folder only when it runs in local mode; on a
    cluster the setting is required, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="funnelforge-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_location(folder: str, name: str) -> str:
    """A new, unused location in a folder."""
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def scratch_location(spark: SparkSession, name: str) -> str:
    """A new, unused location for a table this run writes."""
    return new_location(shared_folder(spark), name)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system remove a path that this run wrote when the session's JVM ends."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)


def store_scratch(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    The stored table cuts the lineage and survives lost executors; it is removed
    when the session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_location(spark, name)
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _versions(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """The version folders of a table, oldest first, and whether each is complete."""
    Path = spark._jvm.org.apache.hadoop.fs.Path
    files = Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(Path(path)):
        return []
    names = sorted(name for f in files.listStatus(Path(path)) if (name := f.getPath().getName()).startswith("version-"))
    return [(f"{path}/{name}", files.exists(Path(f"{path}/{name}/_SUCCESS"))) for name in names]


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """The complete versions of a published table, oldest first."""
    return [version for version, complete in _versions(spark, path) if complete]


def new_version(spark: SparkSession, path: str) -> str:
    """The folder for a table's next version; those of failed writes are not used again."""
    versions = _versions(spark, path)
    number = int(versions[-1][0].rsplit("-", 1)[1]) + 1 if versions else 1
    return f"{path}/version-{number:09d}"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a published table."""
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no published table at {path}")
    return spark.read.parquet(versions[-1])


def publish_table(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` in full and return the rows written."""
    version = new_version(df.sparkSession, path)
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version).count()


def publish_clustered(
    df: DataFrame,
    path: str,
    distribute_by: str,
    sort_by: Sequence[str] = (),
    partitions: int | None = None,
) -> int:
    """Replace a table, distributed by one id column and sorted within files.

    Rows are rebalanced by the id: adaptive execution merges small partitions and
    splits an oversized one (a single very frequent id) across several files
    instead of writing it from one task. Each file is ordered by the sort columns
    so that date filters skip row groups. ``partitions`` fixes the file count
    with a plain hash distribution instead.
    """
    if partitions:
        out = df.repartition(partitions, F.col(distribute_by))
    else:
        out = df.hint("rebalance", distribute_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    return publish_table(out, path)
