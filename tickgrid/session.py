"""Shared-folder helpers.

Jobs that cut lineage (``checkpoint``) or write intermediate tables need a
folder every executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``. Only a local session with no such setting gets a
fresh folder of its own, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints"
        )
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one job's output."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably to the shared folder and cut its lineage.

    The rows are cached while the checkpoint is written, so the plan runs
    once (an uncached checkpoint computes it a second time to save it).
    """
    shared_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def write_once(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder (one run of its plan) and read it back.

    For plans that must run exactly once, such as a streaming micro-batch or a
    scan whose rows are numbered.
    """
    path = work_path(df.sparkSession, "batch")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fetch_small(df: DataFrame) -> tuple[DataFrame, int]:
    """Fetch a small table once, to be sent along with later jobs, and count its rows.

    For tables of a row for each file or split of a micro-batch: storing them
    takes more jobs than the batch's own work.
    """
    rows = df.toArrow()
    return df.sparkSession.createDataFrame(rows, df.schema), rows.num_rows


def run_concurrently(actions, max_workers: int = 4) -> list:
    """Run independent Spark actions from several driver threads.

    Spark schedules jobs submitted from different threads side by side, so
    small writes (one per configuration, say) share the cluster instead of
    queueing. Returns the results in order; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
