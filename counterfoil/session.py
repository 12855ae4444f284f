"""Helpers for Spark session setup, the shared work directory and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(app_name: str = "counterfoil") -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Above 2,000 partitions Spark would record only average block sizes, which hides skew.
        .config("spark.shuffle.accurateBlockSkewedFactor", "5")
        # A small Parquet file can hold millions of rows, so base automatic broadcast joins only
        # on runtime statistics.
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "32m")
        .getOrCreate()
    )


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in the shared folder that `spark.checkpoint.dir` names.

    Every executor can read what is written there, and it outlives any of them. Only a local
    session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    work_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not work_root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        work_root = _get_local_work_root()
    return f"{work_root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@cache
def _get_local_work_root() -> str:
    return tempfile.mkdtemp(prefix="counterfoil-")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first error.
    """
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(with_job_properties(action)) for action in actions]
    return [future.result() for future in futures]
