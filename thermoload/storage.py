"""Where jobs keep the tables they write, and how they read input folders.

Jobs write snapshots and result tables below one shared root.  On a cluster
that root is the folder the session names in ``spark.checkpoint.dir``; a
local session without that setting gets a fresh folder of its own.  Nothing
here ever deletes a path it did not create in the same run.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Version of the on-disk layout of written tables.  Stored tables live in a
# folder that carries it together with a digest of the package's code, so a
# changed job never reads a table an older version of it wrote.
LAYOUT_VERSION = "1"

_CODE_DIGEST: str | None = None
_LOCAL_ROOT: str | None = None


def code_digest() -> str:
    """Short digest of the package's source files."""
    global _CODE_DIGEST
    if _CODE_DIGEST is None:
        root = os.path.dirname(os.path.abspath(__file__))
        h = hashlib.sha1()
        for base, dirs, files in sorted(os.walk(root)):
            dirs.sort()
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    with open(os.path.join(base, name), "rb") as fh:
                        h.update(name.encode())
                        h.update(fh.read())
        _CODE_DIGEST = h.hexdigest()[:12]
    return _CODE_DIGEST


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, taken from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which
    is then also set as its checkpoint directory.  A cluster session without
    it is an error: a machine-local folder would not be shared by executors.
    """
    global _LOCAL_ROOT
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if _LOCAL_ROOT is None:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; set it to a folder all executors share"
                )
            _LOCAL_ROOT = tempfile.mkdtemp(prefix="thermoload-")
        root = _LOCAL_ROOT
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written out below the shared root and read back.

    Loops that join a table with itself store each step this way.  A
    checkpoint keeps the size that Spark estimated for its query, and joins
    multiply estimates, so after some steps the numbers alone fill the memory
    of the driver; files have their real size.
    """
    path = f"{work_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dataset_path(spark: SparkSession, source_folder: str, name: str) -> str:
    """Location of a table that a job derives from an input folder.

    The folder name hashes the absolute input location, so jobs over
    different inputs never share a table.
    """
    source = source_folder.rstrip("/")
    if "://" not in source:
        source = os.path.abspath(source)
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/thermoload-v{LAYOUT_VERSION}-{code_digest()}/{digest}/{name}"


def inputs_state(spark: SparkSession, folder: str, names: Sequence[str]) -> str:
    """Digest of the files (path, size, modification time) behind input tables.

    A stored table whose location carries it is never read again once a file
    of its inputs is added, removed or replaced.  File contents are not read.
    """
    paths = [f"{folder.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    total = files.agg(F.count("*").alias("n"), F.sum(one).alias("total")).first()
    return hashlib.sha1(f"{total['n']}:{total['total']}".encode()).hexdigest()[:16]


def exists(spark: SparkSession, path: str) -> bool:
    """True when a committed dataset (with a ``_SUCCESS`` marker) exists at ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when any file or folder exists at ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))
