"""Versioned tables: replace a stored table atomically without deleting files.

A stored table lives in a folder holding one sub-folder per written version
and a ``_commits`` folder of empty marker files.  Writing a version first
writes its data, then creates its marker; readers take the newest committed
version.  A job stopped half-way leaves an uncommitted folder that nobody
reads, so a restart neither loses nor repeats work, and no file is ever
deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class VersionedTable:
    """A table stored as committed versions below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def commits(self) -> str:
        return f"{self.path}/_commits"

    def versions(self) -> list[str]:
        """Committed version names, oldest first."""
        jpath, fs = _fs(self.spark, self.commits)
        if not fs.exists(jpath):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))

    def latest(self) -> str | None:
        v = self.versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.latest() is not None

    def version_path(self, version: str) -> str:
        return f"{self.path}/v-{version}"

    @staticmethod
    def new_version() -> str:
        # Sortable by time; the random suffix keeps concurrent writers apart.
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, partition_by: Sequence[str] = (), version: str | None = None) -> str:
        """Write ``df`` as a new version and commit it; returns the version name."""
        version = version or self.new_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        self.commit(version)
        return version

    def write_part(self, df: DataFrame, version: str, part: str, partition_by: Sequence[str] = ()) -> None:
        """Write one named part of a version that is committed later."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.version_path(version)}/{part}")

    def commit(self, version: str) -> None:
        """Make ``version`` the newest committed version (creates a marker file)."""
        jpath, fs = _fs(self.spark, f"{self.commits}/{version}")
        out = fs.create(jpath, False)
        out.close()

    def read(self, schema: StructType | None = None, version: str | None = None, part: str | None = None) -> DataFrame:
        """Read the newest (or the given) committed version."""
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed version of the table at {self.path}")
        path = self.version_path(version) + (f"/{part}" if part else "")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)


def write_year_partitioned(table: VersionedTable, df: DataFrame, date_column: str = "obs_date") -> str:
    """Store ``df`` partitioned by the year of ``date_column`` (hidden on read)."""
    return table.write(df.withColumn("year", F.year(date_column)), partition_by=["year"])


def read_year_range(
    table: VersionedTable,
    schema: StructType,
    first_year: int | None = None,
    last_year: int | None = None,
    date_column: str = "obs_date",
) -> DataFrame:
    """Rows of a year-partitioned table with a non-NULL date in an inclusive year range.

    The range is a filter on the partition column, so only the matching
    year folders are listed and read.
    """
    from pyspark.sql.types import IntegerType, StructField

    full = StructType([*schema.fields, StructField("year", IntegerType(), True)])
    df = table.read(schema=full)
    cond = F.col("year").isNotNull() & F.col(date_column).isNotNull()
    if first_year is not None:
        cond = cond & (F.col("year") >= first_year)
    if last_year is not None:
        cond = cond & (F.col("year") <= last_year)
    return df.where(cond).select(*schema.fieldNames())
