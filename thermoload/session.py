"""A Spark session for local runs and tests.

On a cluster, create the session as the cluster requires; the jobs only rely
on the settings they read (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, work_dir: str | None = None) -> SparkSession:
    """Local session with adaptive execution on and the web UI off.

    ``work_dir`` becomes ``spark.checkpoint.dir`` when given; otherwise a
    fresh temporary folder is used if the setting is absent.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("thermoload")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.files.openCostInBytes", str(1 << 20))
        .config("spark.driver.memory", "8g")
    )
    if work_dir is None:
        work_dir = tempfile.mkdtemp(prefix="thermoload-work-")
    builder = builder.config("spark.checkpoint.dir", work_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setCheckpointDir(work_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Jobs with pandas functions (curves, workbook decoding, stateful streams)
    call this.  Where the package is installed on every executor it is a
    harmless extra; otherwise it ships a zip of the package the way
    ``--py-files`` does.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="thermoload-pkg-")
    path = os.path.join(folder, "thermoload.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("thermoload", os.path.relpath(full, root)))
    sc.addPyFile(path)
    _SHIPPED.add(id(sc))
