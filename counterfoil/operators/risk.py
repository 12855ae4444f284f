"""Predict which newly sent entries are likely to be corrected or reversed soon."""

from datetime import date
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.functions.expressions import aliased_columns
from counterfoil.model import BUSINESS_KEY, CHANGES_STATE, NORMALIZED_KEY
from counterfoil.operators.partitioning import repartition_unless_skewed
from counterfoil.session import run_concurrently
from counterfoil.sources.files import materialize, scratch_table

HORIZON_DAYS = 91

# Features used in addition to cycle type. Both are known when an entry is first sent.
_MINOR_FEATURES = {
    "account_class": "left(code_number, 4)",
    "size_class": "CAST(floor(log10(1 + amount)) AS STRING)",
}
_NUM_HASHED_FEATURES = 2048

# Candidate scales for the minor features: 0 ignores them, 1 weights them the same as cycle type.
_MINOR_FEATURE_SCALES = (0.0, 0.1, 1.0)


def get_first_submissions(submissions: DataFrame) -> DataFrame:
    """Return each sent key's `first_sent`, initial `amount` and whether it `changed` in the horizon.

    Rows are pre-aggregated by key and day, so each window partition has at most one row per day.
    """
    is_original = "row_type = 'ORIGINAL'"
    sent_amount = (
        f"IF({is_original}, double(abs(coalesce(dr, 0)) + abs(coalesce(cr, 0))), NULL)"
    )
    state_changes = submissions.where(CHANGES_STATE).selectExpr(
        *NORMALIZED_KEY, "submission_date", "row_type", "dr", "cr"
    )
    daily_changes = (
        repartition_unless_skewed(state_changes, BUSINESS_KEY)
        .groupBy(*BUSINESS_KEY, "submission_date")
        .agg(
            *aliased_columns(
                sent=f"max({sent_amount})", revised=f"any(NOT {is_original})"
            )
        )
    )
    key_window = f"(PARTITION BY {', '.join(BUSINESS_KEY)})"
    age_days = "datediff(submission_date, first_sent)"
    return (
        daily_changes.selectExpr(
            "*",
            f"min(IF(sent IS NULL, NULL, submission_date)) OVER {key_window} AS first_sent",
        )
        .where(f"{age_days} BETWEEN 0 AND {HORIZON_DAYS}")
        .groupBy(*BUSINESS_KEY, "first_sent")
        .agg(
            *aliased_columns(
                changed="any(revised)", amount=f"max(IF({age_days} = 0, sent, NULL))"
            )
        )
    )


def correction_risk(submissions: DataFrame, train_before: date) -> DataFrame:
    """Score every sent key with a logistic regression fit on keys first sent before `train_before`.

    Keys with identical features and label are aggregated into one weighted example, so the solver
    iterates over a table that barely grows with the log. The minor feature scale is tuned on the
    last 91 days of the training period.
    """
    split_exprs = {
        "is_training": f"first_sent < DATE '{train_before}'",
        "is_early": f"first_sent < date_sub(DATE '{train_before}', {HORIZON_DAYS})",
    }
    features = materialize(get_first_submissions(submissions), "first-sendings").select(
        *BUSINESS_KEY,
        "first_sent",
        "changed",
        *aliased_columns(**split_exprs, **_MINOR_FEATURES),
    )
    training_groups = features.where("is_training").groupBy(
        "cycle_type", *_MINOR_FEATURES, "is_early", "changed"
    )
    with scratch_table(training_groups.count(), "risk-examples") as examples:
        scored = _fit_and_score(features, examples)
    return scored.selectExpr(
        *BUSINESS_KEY, "first_sent", "changed", "is_training", "risk"
    )


def _fit_and_score(features: DataFrame, examples: DataFrame) -> DataFrame:
    total_count, changed_count = _count_outcomes(examples)
    if changed_count in (0, total_count):
        # A classifier needs both classes, so fall back to Laplace's rule of succession.
        return features.withColumn(
            "risk", F.lit((changed_count + 1) / (total_count + 2))
        )
    return _with_risk(
        features,
        _fit_model(examples, total_count, _select_best_scale(examples, total_count)),
    )


def _select_best_scale(examples: DataFrame, total_count: int) -> float:
    """Select the minor feature scale with the lowest log loss on a time-based validation split."""
    train = examples.where("is_early")
    validation = examples.where("NOT is_early")
    train_count, changed_count = _count_outcomes(train)
    if changed_count in (0, train_count) or train_count == total_count:
        return _MINOR_FEATURE_SCALES[0]

    def compute_log_loss(scale: float) -> float:
        scored = _with_risk(validation, _fit_model(train, train_count, scale))
        return scored.selectExpr(
            "-sum(count * ln(IF(changed, risk, 1 - risk)))"
        ).first()[0]

    trials = (partial(compute_log_loss, scale) for scale in _MINOR_FEATURE_SCALES)
    return min(
        zip(run_concurrently(examples.sparkSession, *trials), _MINOR_FEATURE_SCALES)
    )[1]


def _count_outcomes(examples: DataFrame) -> tuple[int, int]:
    count_exprs = ("coalesce(sum(count), 0)", "coalesce(sum(IF(changed, count, 0)), 0)")
    return tuple(examples.selectExpr(*count_exprs).first())


def _with_risk(features: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(features).withColumn(
        "risk", vector_to_array("probability")[1]
    )


def _fit_model(
    examples: DataFrame, total_count: int, minor_scale: float
) -> PipelineModel:
    """Fit a logistic regression pipeline with a standard normal prior on every coefficient."""
    hasher = partial(FeatureHasher, numFeatures=_NUM_HASHED_FEATURES)
    scaling_vector = [minor_scale] * _NUM_HASHED_FEATURES
    stages = [
        hasher(inputCols=["cycle_type"], outputCol="major"),
        hasher(inputCols=list(_MINOR_FEATURES), outputCol="minor"),
        ElementwiseProduct(
            scalingVec=scaling_vector, inputCol="minor", outputCol="scaled"
        ),
        VectorAssembler(inputCols=["major", "scaled"], outputCol="features"),
        LogisticRegression(
            weightCol="count", regParam=1 / total_count, standardization=False, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        examples.selectExpr("*", "double(changed) AS label")
    )
