"""Stored tables: a catalog of Parquet folders named ``layer.table``.

A catalog is a root path; table ``silver.clean_states`` lives at ``<root>/silver/clean_states``.
Individual tables can be pointed elsewhere (for example at an upstream team's bronze export).
Writes report how many rows they wrote using ``DataFrame.observe``, so the count is gathered in the
same pass that writes the data instead of by a second job.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_scratch(spark: SparkSession, name: str = "contrail") -> str:
    """A fresh folder for this run under the cluster's shared checkpoint directory.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint directory) so that
    every executor can read what is written there. Only a local-mode session, whose executors all
    run in this process, falls back to a new folder under the machine's temporary directory (and
    uses it as its checkpoint directory too); on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="contrail-")
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _missing(exc: AnalysisException) -> bool:
    condition = exc.getCondition() if hasattr(exc, "getCondition") else exc.getErrorClass()
    return condition in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")  # the latter: no data files yet


def _on_storage(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), at


def written_at(spark: SparkSession, path: str) -> int | None:
    """When the last write to ``path`` finished, in epoch milliseconds (Spark marks it with
    ``_SUCCESS``); None if there was none or an overwrite hasn't finished."""
    storage, done = _on_storage(spark, f"{path}/_SUCCESS")
    return storage.getFileStatus(done).getModificationTime() if storage.exists(done) else None


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` has finished."""
    return written_at(spark, path) is not None


def mark_written(spark: SparkSession, path: str) -> None:
    """Note a finished write where Spark doesn't, as when it replaces single partitions."""
    storage, done = _on_storage(spark, f"{path}/_SUCCESS")
    storage.create(done, True).close()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    storage, at = _on_storage(spark, path)
    return sorted(s.getPath().getName() for s in storage.listStatus(at) if s.isDirectory()) if storage.exists(at) else []


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder, not a file."""
    storage, at = _on_storage(spark, path)
    return storage.exists(at) and storage.getFileStatus(at).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder at ``path``; one that is there stays as it is."""
    storage, at = _on_storage(spark, path)
    storage.mkdirs(at)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made in this run."""
    storage, at = _on_storage(spark, path)
    storage.delete(at, True)


class Catalog:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, locations: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.locations = dict(locations or {})

    def location(self, name: str) -> str:
        if name in self.locations:
            return self.locations[name]
        layer, table = name.split(".", 1)
        return f"{self.root}/{layer}/{table}"

    def exists(self, name: str) -> bool:
        """True when the table can be resolved. Only a missing path or one without data files counts as
        absent; any other read error propagates."""
        try:
            self.spark.read.parquet(self.location(name)).schema
            return True
        except AnalysisException as exc:
            if _missing(exc):
                return False
            raise

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.location(name))

    def _write(self, df: DataFrame, name: str, mode: str, partition_by: list[str] | None, dynamic: bool = False) -> int:
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.location(name))
        return int(obs.get["rows"])

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
        """Append rows; returns the number written."""
        return self._write(df, name, "append", partition_by)

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> int:
        """Overwrite only the partitions that ``df`` holds rows for; returns rows written."""
        rows = self._write(df, name, "overwrite", partition_by, dynamic=True)
        mark_written(self.spark, self.location(name))
        return rows

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
        """Replace the table's contents; returns the number of rows written.

        ``df`` must not read the table it replaces; callers that merge into a table materialise
        the merged result first (see ``contrail.jobs.merges``).
        """
        return self._write(df, name, "overwrite", partition_by)
