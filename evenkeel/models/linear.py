"""Least-squares linear regression and per-student random effects."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    var_pop,
    var_samp,
)

# A small ridge penalty keeps the normal equations solvable when features are collinear.
_RIDGE_PENALTY = 1e-8

# Lower bound on the between-student variance, as a fraction of the within-student variance.
_MIN_BETWEEN_VARIANCE_RATIO = 0.01


def fit_linear(
    train_df: DataFrame, features: Mapping[str, Column], label_col: str
) -> Column:
    """Fit a linear model and return its prediction expression, or null if ``train_df`` is empty.

    Missing features are imputed with their training mean, so every row gets a prediction.
    ``train_df`` is scanned more than once.
    """
    feature_exprs = [feature.cast("double") for feature in features.values()]
    n_rows, mean_label, is_constant_label, *means = train_df.agg(
        count("*"),
        avg(label_col),
        F.min(label_col) == F.max(label_col),
        *map(avg, feature_exprs)
    ).first()
    centred_features = {
        name: coalesce(expr - mean, lit(0.0))
        for name, expr, mean in zip(features, feature_exprs, means)
        if mean is not None
    }
    if not n_rows or is_constant_label or not centred_features:
        return lit(mean_label).cast("double")

    features_df = train_df.select(
        col(label_col).alias("label"),
        *[expr.alias(name) for name, expr in centred_features.items()]
    )
    assembled_df = VectorAssembler(
        inputCols=list(centred_features), outputCol="features"
    ).transform(features_df)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(assembled_df)
    terms = (
        expr * float(coef)
        for expr, coef in zip(centred_features.values(), model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def aggregate_by_student(df: DataFrame, value: Column) -> DataFrame:
    """Return the count (``n``), ``mean`` and sample ``variance`` of ``value`` for each student."""
    return (
        df.filter(col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            count(value).alias("n"),
            avg(value).alias("mean"),
            var_samp(value).alias("variance"),
        )
    )


class StudentEffects(NamedTuple):
    """A random-intercept model: grand mean, between-student variance and within-student variance.

    The column expressions apply to the output of ``aggregate_by_student``.
    """

    centre: float
    between: float
    within: float

    @classmethod
    def estimate(cls, student_stats_df: DataFrame) -> "StudentEffects":
        """Fit by the method of moments, weighting students equally regardless of sample size."""
        grand_mean, var_of_means, within_var, mean_inverse_n = (
            value or 0.0
            for value in student_stats_df.agg(
                avg("mean"), var_pop("mean"), avg("variance"), avg(1 / col("n"))
            ).first()
        )
        within_var = within_var or var_of_means or 1.0
        return cls(
            grand_mean,
            max(
                var_of_means - within_var * mean_inverse_n,
                _MIN_BETWEEN_VARIANCE_RATIO * within_var,
            ),
            within_var,
        )

    def _trust(self) -> Column:
        return col("n") / (col("n") + self.within / self.between)

    def expected(self) -> Column:
        """Return the student's mean shrunk towards the grand mean, more strongly for small ``n``."""
        return self.centre + self._trust() * (col("mean") - self.centre)

    def uncertainty(self) -> Column:
        """Return the predictive standard deviation of a student's next value around ``expected``."""
        return sqrt(self.within + self.between * (1 - self._trust()))
