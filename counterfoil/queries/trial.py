"""Sandbox stores and the default run time for queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from counterfoil.plans.setup import link_installation
from counterfoil.session import work_folder
from counterfoil.sources.store import Store

# Fixed so that query results do not depend on the current date.
RUN_TIME = datetime(2026, 1, 12, 6)
RUN_DATE = RUN_TIME.date()


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared work directory."""
    return Store(spark, work_folder(spark, "store"))


def create_sandbox_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store seeded with the snapshot, submissions, state and audit log in `data_dir`."""
    store = create_empty_store(spark)
    link_installation(store, data_dir)
    return store
