"""Where jobs keep what they write.

Jobs that store tables, models or stream progress put them under the shared
folder the cluster names in ``spark.checkpoint.dir``, never on a machine-local
temporary folder. Each run gets a fresh sub-folder, so a job never deletes or
overwrites anything it did not make itself.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session: ``spark.checkpoint.dir``.

    Where that is unset, a session on one machine uses a folder in its warehouse. On a
    cluster that could be a folder of the driver alone, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "pricepanel", job, uuid.uuid4().hex)
