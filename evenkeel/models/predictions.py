"""Stress level predictions for unrated assessments, missing answers and the next response."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, struct, when

from evenkeel.config import FACTORS, LEVEL_COLUMN
from evenkeel.functions.columns import finite_or_null, is_finite, start_of_day
from evenkeel.models.linear import StudentEffects, fit_linear, aggregate_by_student
from evenkeel.operators.buckets import compute_cut_points
from evenkeel.operators.dedup import select_distinct_rows
from evenkeel.operators.skew import lookup_join
from evenkeel.sources.tables import read_profiles, read_responses
from evenkeel.workspace import materialize

STUDENT_KEY = "student_id"
HISTORY_END = date(2025, 3, 1)

# Rows whose ID is a multiple of this are held out from training to measure accuracy.
HOLDOUT_MODULUS = 5

# Daily hours outside these ranges are probably data entry errors.
VALID_HOUR_RANGES = {"sleep_duration": (2, 14), "study_hours": (0, 16)}

# With this scale, the logistic function approximates the standard normal CDF to within 0.01.
_PROBIT_TO_LOGIT_SCALE = 1.702


def _assign_split(id_col: str, unlabelled_role: str) -> Column:
    is_holdout = col(id_col) % HOLDOUT_MODULUS == 0
    return (
        when(finite_or_null(LEVEL_COLUMN).isNull(), unlabelled_role)
        .when(is_holdout, "test")
        .otherwise("train")
        .alias("role")
    )


def score_assessments(profiles: DataFrame) -> DataFrame:
    """Predict the counsellor's rating of every distinct assessment from its factors."""
    df = materialize(
        select_distinct_rows(
            profiles,
            STUDENT_KEY,
            LEVEL_COLUMN,
            _assign_split(STUDENT_KEY, "unrated"),
            *FACTORS,
        )
    )
    prediction = fit_linear(
        df.filter(col("role") == "train"),
        {f: finite_or_null(f) for f in FACTORS},
        LEVEL_COLUMN,
    )
    return df.select(STUDENT_KEY, LEVEL_COLUMN, "role", prediction.alias("predicted"))


def impute_levels(responses: DataFrame) -> DataFrame:
    """Impute missing stress levels, and predict the holdout rows for evaluation.

    The estimate is a linear regression on sleep and study hours plus a per-student random intercept
    fitted on the residuals. Each feature is included twice, raw and with out-of-range values nulled,
    so that data entry errors do not bias its coefficient towards zero.
    """
    features = {name: finite_or_null(name) for name in VALID_HOUR_RANGES}
    for name, (min_hours, max_hours) in VALID_HOUR_RANGES.items():
        features[f"plausible_{name}"] = when(
            col(name).between(min_hours, max_hours), col(name)
        )
    output_cols = ["record_id", STUDENT_KEY, "role", LEVEL_COLUMN]
    df = materialize(
        select_distinct_rows(
            responses,
            "record_id",
            STUDENT_KEY,
            _assign_split("record_id", "missing"),
            LEVEL_COLUMN,
            *VALID_HOUR_RANGES,
        )
    )
    train_df = df.filter(col("role") == "train")
    prediction = fit_linear(train_df, features, LEVEL_COLUMN)

    residual_stats_df = materialize(
        aggregate_by_student(train_df, col(LEVEL_COLUMN) - prediction)
    )
    student_effects_df = residual_stats_df.select(
        STUDENT_KEY,
        StudentEffects.estimate(residual_stats_df).expected().alias("tendency"),
    )
    scoring_df = lookup_join(
        df.filter(col("role") != "train"), student_effects_df, [STUDENT_KEY]
    )
    return scoring_df.select(
        *output_cols, (prediction + coalesce("tendency", lit(0.0))).alias("estimate")
    )


def next_response_risk(
    responses: DataFrame, history_end: date = HISTORY_END
) -> DataFrame:
    """For each student with history, estimate the probability of a high next stress level.

    The high cut point and the model use only data before ``history_end``. ``next_high`` is the
    observed outcome for students who responded again; timestamp ties resolve to the higher level.
    """
    valid_df = responses.filter(is_finite(LEVEL_COLUMN)).dropna(
        subset=[STUDENT_KEY, "received_at"]
    )
    is_history = col("received_at") < start_of_day(history_end)
    history_df = materialize(
        select_distinct_rows(valid_df.filter(is_history), STUDENT_KEY, LEVEL_COLUMN)
    )
    high_cut = lit(compute_cut_points(history_df).high).cast("double")
    student_stats_df = materialize(aggregate_by_student(history_df, col(LEVEL_COLUMN)))
    effects = StudentEffects.estimate(student_stats_df)
    risk = 1 / (
        1
        + exp(
            _PROBIT_TO_LOGIT_SCALE
            * (high_cut - effects.expected())
            / effects.uncertainty()
        )
    )

    next_response = F.min(struct("received_at", (-col(LEVEL_COLUMN)).alias("negated")))
    outcomes_df = (
        valid_df.filter(~is_history)
        .groupBy(STUDENT_KEY)
        .agg((-next_response["negated"] > high_cut).alias("next_high"))
    )
    return student_stats_df.join(outcomes_df, STUDENT_KEY, "left").select(
        STUDENT_KEY, col("n").alias("n_history"), "next_high", risk.alias("risk")
    )


def predict_assessed_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of the counsellor's rating on the assessed factors and score every assessment."""
    return score_assessments(read_profiles(spark, data_dir))


def impute_missing_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing stress levels so that they can be bucketed, and score the holdout set."""
    return impute_levels(read_responses(spark, data_dir))


def high_stress_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each student's risk of a high-stress next response, using only historical data."""
    return next_response_risk(read_responses(spark, data_dir))
