"""Statistical models: survey weighting, natural breaks, regression, prediction and clustering."""

from evenkeel.models.breaks import natural_break_buckets
from evenkeel.models.clusters import cluster_assessments
from evenkeel.models.predictions import (
    high_stress_early_warning,
    impute_missing_stress,
    predict_assessed_level,
)
from evenkeel.models.regression import stress_regression_by_department
from evenkeel.models.weights import nonresponse_weights

__all__ = [
    "cluster_assessments",
    "high_stress_early_warning",
    "impute_missing_stress",
    "natural_break_buckets",
    "nonresponse_weights",
    "predict_assessed_level",
    "stress_regression_by_department",
]
