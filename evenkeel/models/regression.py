"""Regression of stress level on sleep and study hours, fitted for all groups in one aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop, sqrt, try_divide, when

from evenkeel.config import LEVEL_COLUMN
from evenkeel.functions.columns import all_of, is_finite
from evenkeel.operators.dedup import select_distinct_rows
from evenkeel.sources.tables import read_responses

SLEEP, STUDY = "sleep_duration", "study_hours"
MIN_ROWS = 30
MAX_CORRELATION = 0.9999


def fit_habit_regression(
    responses: DataFrame, group_col: str = "department"
) -> DataFrame:
    """Fit a per-group OLS regression of stress level on sleep and study hours, from covariances.

    The estimates are null for groups with fewer than ``MIN_ROWS`` rows, a constant column or
    collinear predictors.
    """
    columns = (LEVEL_COLUMN, SLEEP, STUDY)
    df = select_distinct_rows(
        responses.filter(all_of(map(is_finite, columns))), group_col, *columns
    )
    cov = covar_pop
    sleep_var = cov(SLEEP, SLEEP)
    study_var = cov(STUDY, STUDY)
    sleep_study_cov = cov(SLEEP, STUDY)
    determinant = sleep_var * study_var - sleep_study_cov * sleep_study_cov
    sleep_effect = try_divide(
        cov(SLEEP, LEVEL_COLUMN) * study_var
        - cov(STUDY, LEVEL_COLUMN) * sleep_study_cov,
        determinant,
    )
    study_effect = try_divide(
        cov(STUDY, LEVEL_COLUMN) * sleep_var
        - cov(SLEEP, LEVEL_COLUMN) * sleep_study_cov,
        determinant,
    )
    explained_var = sleep_effect * cov(SLEEP, LEVEL_COLUMN) + study_effect * cov(
        STUDY, LEVEL_COLUMN
    )
    estimates = {
        "intercept": avg(LEVEL_COLUMN)
        - sleep_effect * avg(SLEEP)
        - study_effect * avg(STUDY),
        "sleep_effect": sleep_effect,
        "study_effect": study_effect,
        "r_squared": try_divide(explained_var, cov(LEVEL_COLUMN, LEVEL_COLUMN)),
    }
    is_valid_fit = (
        (count("*") >= MIN_ROWS)
        & all_of(F.min(name) < F.max(name) for name in columns)
        & (F.abs(sleep_study_cov) <= MAX_CORRELATION * sqrt(sleep_var * study_var))
    )
    return df.groupBy(group_col).agg(
        count("*").alias("n_rows"),
        *[when(is_valid_fit, value).alias(name) for name, value in estimates.items()],
    )


def stress_regression_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in stress level per hour of sleep and of study for each department."""
    return fit_habit_regression(read_responses(spark, data_dir))
