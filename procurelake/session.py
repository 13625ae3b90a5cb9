"""Session settings and the shared work folder.

Jobs that cut lineage, keep streaming progress or stage a publication write into
the folder the cluster names in ``spark.checkpoint.dir``, or into the warehouse
where that is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime partition
# coalescing towards a target size, and skew-join splitting) on, ANSI
# arithmetic on. The shuffle partition count itself is left to the cluster:
# set it from the largest shuffle (about its bytes / 200 MB) and let adaptive
# execution coalesce the small stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "procurelake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder of the session.

    Read from ``spark.checkpoint.dir``, else the context's checkpoint folder,
    else a ``_work`` folder in the warehouse, which executors share as well.
    """
    sc = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"
