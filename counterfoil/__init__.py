"""A double-entry journal on Spark, with batch jobs that keep an external ledger in sync."""

__version__ = "0.1.0"
