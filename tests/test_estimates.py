"""Tests that compare estimates with exact results and evaluate the risk model on held-out keys."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from statistics import mean

import pytest

from counterfoil.model import BUSINESS_KEY
from counterfoil.operators import estimates
from counterfoil.operators.risk import correction_risk
from counterfoil.sources.billing import REVENUE_RECOGNITIONS
from counterfoil.sources.ledger import SNAPSHOT, SUBMISSIONS
from tests.support import MONDAY, collect_multiset, make_journal_row, make_df, run_sql

TRAINING_CUTOFF_DATE = date(2025, 7, 1)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_entity_estimates_approximate_exact_distinct_counts(spark, large_dir):
    _, exact_counts = run_sql(
        large_dir,
        """SELECT city_id, CAST(date_trunc('month', start_date) AS DATE), count(*),
            count(DISTINCT (accountable_entity_id, accountable_entity_type))
        FROM revenue_recognitions
        WHERE start_date >= '2024-04-01' AND state NOT IN ('CANCELLED', 'INVALIDATED')
            AND accountable_entity_id IS NOT NULL AND accountable_entity_type IS NOT NULL
        GROUP BY ALL""",
    )
    rows = estimates.estimate_distinct_billed_entities(
        REVENUE_RECOGNITIONS.read(spark, large_dir)
    ).collect()
    expected = {row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact_counts}
    assert {row[:3]: row[3] for row in rows} == expected


def test_large_group_estimate_ignores_row_order_and_duplicates(spark):
    recognitions_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "CAST(log2(id + 1) AS BIGINT) AS city_id",
        "id AS accountable_entity_id",
        "'ITEM' AS accountable_entity_type",
        "'RECOGNISED' AS state",
        "DATE '2025-01-01' AS start_date",
    )
    duplicated_df = recognitions_df.union(recognitions_df).repartition(7)
    baseline, with_duplicates = (
        dict(
            estimates.estimate_distinct_billed_entities(df)
            .select("city_id", "entity_estimate")
            .collect()
        )
        for df in (recognitions_df, duplicated_df)
    )
    assert baseline == with_duplicates
    assert [baseline[n] for n in range(17)] == pytest.approx(
        [2**n for n in range(17)], rel=0.05
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, large_dir):
    _, groups = run_sql(
        large_dir,
        """SELECT vertical, cycle_type, list_sort(list(abs(coalesce(dr, 0) - coalesce(cr, 0))))
        FROM submissions WHERE row_type = 'CORRECTION_DELTA' GROUP BY ALL""",
    )
    rows = estimates.estimate_correction_quantiles(
        SUBMISSIONS.read(spark, large_dir)
    ).collect()
    assert len(rows) == len(groups)
    for row, (*_, amounts) in zip(sorted(rows), sorted(groups)):
        assert row.delta_count == len(amounts)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert bisect_right(amounts, estimate) >= (quantile - 0.005) * len(amounts)
            assert bisect_left(amounts, estimate) <= (quantile + 0.005) * len(amounts)


def test_trend_fits_linear_data_exactly_and_requires_three_points(spark):
    def make_weekly_rows(city_id, *revenues):
        return [
            make_journal_row(
                "1001010",
                cr=revenue,
                start=MONDAY + timedelta(weeks=week),
                city_id=city_id,
            )
            for week, revenue in enumerate(revenues)
        ]

    rows = (
        make_weekly_rows(1, 10, 12, 14)
        + make_weekly_rows(2, 0.1, 0.1, 0.1)
        + make_weekly_rows(3, 1, 2)
    )
    snapshot_df = make_df(spark, SNAPSHOT, rows)
    trends_df = estimates.fit_revenue_trend(
        snapshot_df, MONDAY, MONDAY + timedelta(weeks=10)
    )
    assert set(
        collect_multiset(trends_df, "city_id", "slope", "intercept", "forecast")
    ) == {
        (1, 2.0, 10.0, 30.0),
        (2, 0.0, 0.1, 0.1),
    }


def test_trends_match_sql_linear_regression(spark, large_dir):
    _, reference_fits = run_sql(
        large_dir,
        f"""SELECT city_id, vertical, regr_slope(y, x), regr_intercept(y, x)
        FROM (
            SELECT city_id, vertical, (start_date - DATE '{MONDAY}') / 7 AS x,
                sum(coalesce(cr, 0) - coalesce(dr, 0)) AS y
            FROM journal_snapshot WHERE code_number LIKE '1001%' GROUP BY ALL
        )
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING count(*) >= 3""",
    )
    trends = estimates.fit_revenue_trend(
        SNAPSHOT.read(spark, large_dir), MONDAY, MONDAY
    ).collect()
    expected = {fit[:2]: pytest.approx(fit[2:], abs=1e-6) for fit in reference_fits}
    assert {row[:2]: (row.slope, row.intercept) for row in trends} == expected


def area_under_curve(rows, score_fn):
    positive_scores = [score_fn(row) for row in rows if row.changed]
    negative_scores = sorted(score_fn(row) for row in rows if not row.changed)
    ranks = (
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for score in positive_scores
    )
    return mean(ranks) / (2 * len(negative_scores))


def test_holdout_auc_is_comparable_to_cycle_type_baseline(spark, large_dir):
    rows = correction_risk(
        SUBMISSIONS.read(spark, large_dir), TRAINING_CUTOFF_DATE
    ).collect()
    labels_by_cycle_type = defaultdict(list)
    for row in rows:
        assert 0 <= row.risk <= 1
        if row.is_training:
            labels_by_cycle_type[row.cycle_type].append(row.changed)
    change_rates = {
        cycle_type: mean(labels) for cycle_type, labels in labels_by_cycle_type.items()
    }
    holdout_rows = [row for row in rows if not row.is_training]
    baseline_auc = area_under_curve(
        holdout_rows, lambda row: change_rates[row.cycle_type]
    )
    assert (
        area_under_curve(holdout_rows, lambda row: row.risk)
        >= baseline_auc - 0.05
        > 0.55
    )


def test_labels_are_based_on_first_submission_per_key(spark, hostile_dir):
    log_df = SUBMISSIONS.read(spark, hostile_dir)
    dates_by_key = defaultdict(lambda: defaultdict(list))
    for row in log_df.fillna("", "store_id").collect():
        dates_by_key[tuple(row[name] for name in BUSINESS_KEY)][row.row_type].append(
            row.submission_date
        )
    expected = {}
    for key, dates_by_type in dates_by_key.items():
        if dates_by_type["ORIGINAL"]:
            first_date = min(dates_by_type["ORIGINAL"])
            lag_days = [
                (day - first_date).days
                for day in dates_by_type["RESTATEMENT"] + dates_by_type["REVERSAL"]
            ]
            expected[
                (
                    *key,
                    first_date,
                    any(0 <= lag <= 91 for lag in lag_days),
                    first_date < TRAINING_CUTOFF_DATE,
                )
            ] = 1
    assert (
        collect_multiset(correction_risk(log_df, TRAINING_CUTOFF_DATE).drop("risk"))
        == expected
    )


def test_holdout_labels_do_not_leak_into_scores(spark, sample_dir):
    def collect_scores(df):
        return {
            row[:8]: row.risk
            for row in correction_risk(df, TRAINING_CUTOFF_DATE).collect()
        }

    log_df = SUBMISSIONS.read(spark, sample_dir)
    censored_df = log_df.where(
        f"row_type = 'ORIGINAL' OR start_date < DATE '{TRAINING_CUTOFF_DATE}'"
    )
    assert collect_scores(censored_df) == pytest.approx(collect_scores(log_df))
