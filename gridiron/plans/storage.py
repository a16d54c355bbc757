"""Where jobs that write tables put them.

Jobs write under an explicit folder when given one.  Otherwise they take a
fresh run folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("no output folder given and spark.checkpoint.dir is not set")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """``out`` when given, else a new folder for this run under the shared folder."""
    if out:
        return out.rstrip("/")
    return f"{shared_folder(spark)}/gridiron/{job}/{uuid.uuid4().hex}"
