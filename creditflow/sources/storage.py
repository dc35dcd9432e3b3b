"""Durable storage for derived tables: shared work folders and versioned publishing.

Plain Parquet has no MERGE or DELETE, and overwriting a path that the same job reads destroys
it. Derived tables are therefore written as numbered versions under one root
(``<root>/v000001``, ``v000002`` ...). A version counts once its ``_SUCCESS`` marker exists,
which the Spark commit protocol writes only after every task has committed, so readers see
either the old or the new complete table, never a partial one. One writer per table is assumed.

Work folders live under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never on a machine-local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v"
SUCCESS_MARKER = "_SUCCESS"
#: Ids are hexadecimal text, of which this codec halves what Spark's default leaves as it is.
COMPRESSION = "zstd"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a folder every executor shares")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/creditflow/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh work folder and read back, for results that are used several times."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A table published as complete numbered versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
                if is_complete(self.spark, f"{self.root}/{name}"):
                    out.append(int(name[len(VERSION_PREFIX):]))
        return sorted(out)

    def current_version(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def _version_path(self, version: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{version:06d}"

    def exists(self) -> bool:
        return self.current_version() is not None

    def create_if_absent(self) -> None:
        """Publish an empty first version when the table has none yet."""
        if not self.exists():
            if self.schema is None:
                raise ValueError("an empty table needs a schema")
            self.publish(self.spark.createDataFrame([], self.schema))

    def truncate(self) -> int:
        """Publish an empty version with the table's schema (the table keeps existing)."""
        if self.schema is None:
            raise ValueError("an empty version needs a schema")
        return self.publish(self.spark.createDataFrame([], self.schema))

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"table {self.root} has no published version")
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self._version_path(version))

    def current_path(self) -> str:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"table {self.root} has no published version")
        return self._version_path(version)

    def next_version_path(self) -> tuple[int, str]:
        """The number and folder of the next version; the folder does not exist yet."""
        version = (self.current_version() or 0) + 1
        path = self._version_path(version)
        while path_exists(self.spark, path):
            version += 1
            path = self._version_path(version)
        return version, path

    def publish(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version; readers switch only once it is complete."""
        version, path = self.next_version_path()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path, compression=COMPRESSION)
        return version
