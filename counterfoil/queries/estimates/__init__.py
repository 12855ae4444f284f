"""Estimates and models that help prioritise review before a batch is approved."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from counterfoil.operators import estimates, risk
from counterfoil.queries.trial import RUN_DATE
from counterfoil.rules import DEFAULT_RULES
from counterfoil.sources.billing import REVENUE_RECOGNITIONS
from counterfoil.sources.books import Books, read_books
from counterfoil.sources.ledger import SNAPSHOT, SUBMISSIONS


def approx_billed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct billed entities per city and month; a drop suggests missing source data."""
    return estimates.estimate_distinct_billed_entities(
        REVENUE_RECOGNITIONS.read(spark, data_dir)
    )


def approx_correction_quantiles(spark: SparkSession, books: Books) -> DataFrame:
    """Estimate quantiles of correction size, to help identify outliers among new deltas."""
    return estimates.estimate_correction_quantiles(
        read_books(spark, books, SUBMISSIONS)
    )


def revenue_trend_forecast(
    spark: SparkSession, books: Books, week: date = RUN_DATE
) -> DataFrame:
    """Fit a revenue trend per city and vertical, and forecast revenue for `week`."""
    return estimates.fit_revenue_trend(
        read_books(spark, books, SNAPSHOT), DEFAULT_RULES.cutoff, week
    )


def correction_risk(
    spark: SparkSession, books: Books, train_before: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict the probability that each sent entry is corrected or reversed within 91 days."""
    return risk.correction_risk(read_books(spark, books, SUBMISSIONS), train_before)
