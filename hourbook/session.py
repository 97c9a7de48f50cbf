"""Session helpers: shared scratch locations for checkpoints and state."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    Streaming checkpoints, merge state and lineage cuts go under it, so they
    survive the loss of any executor.  A session that runs on this machine alone
    gets a new temporary folder if it has none; any other session must name one.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    return path


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one job run under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "hourbook", name, uuid.uuid4().hex)


# Log rows take about 300 bytes each while equal ones are found, so a task holds some 300 MB of them.
ROWS_PER_TASK = 1_000_000


def spread(rows: DataFrame, *keys: str, count: int = 0) -> DataFrame:
    """Deal `rows` out by `keys` over all shuffle partitions, or over more if there are many rows.

    Spark joins small partitions into one unless their number is given.  That
    is wrong for rows that take much more room after the shuffle than in it:
    schedules that become days, or log rows that are held in memory.  With
    `count`, the number of rows, a partition gets about ROWS_PER_TASK at most.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(partitions, -(-count // ROWS_PER_TASK)), *keys)
