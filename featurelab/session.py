"""Session defaults and the shared output folder.

Jobs that write tables put them under one shared folder.  On a cluster that
folder is the one the cluster names in ``spark.checkpoint.dir`` (it must be
reachable from every executor, e.g. HDFS or an object store).  Only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "featurelab", extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the defaults the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session that has neither gets a fresh folder, which is also set as
    the checkpoint folder; any other session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if root.startswith("file:"):
            root = "/" + root[len("file:"):].lstrip("/")
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="featurelab-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df):
    """``df`` written to the checkpoint folder and read back from there.

    A reliable checkpoint: it cuts the lineage (a lost executor is recovered
    from the written table) and makes a result that is read several times
    the same every time.  The folder is resolved first, as in
    :func:`checkpoint_root`."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, never used by an earlier run."""
    root = checkpoint_root(spark)
    path = f"{root}/featurelab-runs/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make ``featurelab`` importable in the Python workers.

    Pandas UDFs defined here are pickled by reference, so workers import the
    package.  Deployments normally ship it with ``--py-files`` or install it;
    when neither happened, the package is zipped once on the driver and
    distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    token = f"{sc.applicationId}"
    if token in _SHIPPED:
        return
    if spark.conf.get("spark.submit.pyFiles", "") or os.environ.get("FEATURELAB_INSTALLED"):
        _SHIPPED.add(token)
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="featurelab-lib-"), "featurelab.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(token)
