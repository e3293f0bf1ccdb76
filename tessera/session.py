"""Session construction and the shared work folder.

Jobs that must cut lineage or publish output write under the folder the cluster names in
``spark.checkpoint.dir``.  A session that has none (a laptop, a unit test) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Remembers the folder made for a local session that names none.
WORK_CONF = "tessera.work.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera",
                  driver_memory: str = "16g") -> SparkSession:
    """A session tuned for the library: AQE on, UTC session zone, Arrow transfer, no web UI.

    ``driver_memory`` only matters for local runs, where the driver JVM also runs every task.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    Reads ``spark.checkpoint.dir`` from the session.  Where it is unset, a local session gets a fresh folder,
    remembered for its later calls; on a cluster that is an error, because executors cannot share the driver's disk.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(WORK_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tessera-work-")
        spark.conf.set(WORK_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return os.path.join(work_root(spark), name, stamp)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared work folder and continue from it.

    Used after expensive stages that several later stages read (pair distances, cluster assignments,
    component scores): the plan that follows starts from the written files, so a lost executor does not
    recompute the whole history and the query plans stay small.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under the work root and read it back.

    Like a checkpoint it cuts lineage, but it is columnar and compressed, and Spark knows the size of what it reads.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
