"""Where a run keeps its tables, read from the Spark session.

Jobs never hard-code storage.  The warehouse root is the session setting
``spark.estrela.warehouse`` when present, otherwise a folder ``estrela``
under ``spark.sql.warehouse.dir``: on a cluster both name shared storage.
Lineage cuts use ``spark.checkpoint.dir`` when the cluster names one; only
when it is unset (a local session, a test) is a folder under the warehouse
root used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_SETTING = "spark.estrela.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold layers."""
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/estrela"
    return root.rstrip("/")


def layer_path(spark: SparkSession, layer: str, name: str, root: str | None = None) -> str:
    """Folder of table ``name`` in ``layer`` (``bronze``, ``silver``, ``gold``...)."""
    return f"{(root or warehouse_root(spark)).rstrip('/')}/{layer}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Make sure ``DataFrame.checkpoint`` has reliable storage and return it.

    Sessions without a local SparkContext (Spark Connect) take the
    cluster's ``spark.checkpoint.dir`` as configured.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{warehouse_root(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def parallelism(spark: SparkSession) -> int:
    """Number of tasks that run at once on the cluster (cores), for spreading small inputs."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the checkpoint storage (eagerly).

    Used where a plan holds a nondeterministic step, such as sampled range
    boundaries, that must be evaluated exactly once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_token() -> str:
    """A fresh name for the folders one run writes (starts with a letter, so it never reads as a number)."""
    return "r" + uuid.uuid4().hex[:12]
