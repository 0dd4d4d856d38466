"""Session helpers: the shared work folder, scratch tables, and shipping the package.

Jobs that must cut lineage or persist intermediate tables write them under the
folder named by the session setting ``spark.checkpoint.dir``. That folder must be
on storage every executor can reach (HDFS, S3, a shared mount). When it is not
set, the jobs use ``graphloom-work`` below ``spark.sql.warehouse.dir``; on a
cluster they refuse to start if that is a folder of the local machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"
SHIPPED_KEY = "spark.graphloom.shipped"
SHIP_KEY = "spark.graphloom.shipPackage"


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, else below the warehouse folder."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = default_root(spark.conf.get(WAREHOUSE_DIR_KEY), spark.sparkContext.master or "")
    return root.rstrip("/")


def default_root(warehouse: str, master: str) -> str:
    """The work folder below a warehouse folder, which on a cluster must not be machine-local."""
    if warehouse.startswith("file:") and not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to shared storage: executors cannot share {warehouse}")
    return warehouse.rstrip("/") + "/graphloom-work"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work root for one table or stream of this run."""
    return f"{work_root(spark)}/graphloom/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Used where one expensive intermediate (for example the parsed syntax table)
    feeds several branches of a plan: every branch then scans the written table
    instead of recomputing it, and lineage is cut, so a lost executor costs a
    re-read rather than a re-parse.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Python UDFs and ``mapInArrow`` functions are unpickled on the workers, which
    must import ``graphloom``. On a local master (workers on this machine) the
    package is zipped into the work folder and added with ``addPyFile``. On a
    cluster the package is expected to be installed on the executors or passed
    with ``--py-files``; set ``spark.graphloom.shipPackage=true`` to ship it from
    the driver anyway.
    """
    if spark.conf.get(SHIPPED_KEY, None):
        return
    master = spark.sparkContext.master or ""
    wanted = spark.conf.get(SHIP_KEY, "auto")
    if wanted == "false" or (wanted == "auto" and not master.startswith("local")):
        spark.conf.set(SHIPPED_KEY, "true")
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    root = work_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root or ":" in local_root.split("/")[0]:
        folder = tempfile.mkdtemp(prefix="graphloom-")
    else:
        folder = os.path.join(local_root, "graphloom-package", uuid.uuid4().hex)
        os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "graphloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for current, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(current, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(SHIPPED_KEY, "true")
