"""Where jobs put their outputs and lineage cuts.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``. When a session has none (a local session started
without it) a private folder is created, but only for ``local`` masters: a
cluster must always name a shared folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, creating a private one for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder to write to"
            )
        configured = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/jobs/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder.

    Used where a result is read more than once and must be identical each time
    (offsets computed from one pass and applied in another), and where a lost
    executor must not force recomputation of a long plan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per Spark context).

    Operators that run Python on executors (``mapInPandas``) pickle references
    to functions of this package; the package is zipped on the driver and
    distributed with ``addPyFile``, as ``--py-files`` would do.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_quarry_shipped", False):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="quarry-code-"), "quarry.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    sc._quarry_shipped = True


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
