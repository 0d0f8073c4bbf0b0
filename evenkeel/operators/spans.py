"""Exact order statistics for large columns, using a small, adaptively refined summary.

The summary divides the value range into spans and tracks each span's count, sum, minimum and
maximum. A query that falls inside a span is resolved by splitting that span in another aggregation.
Each pass returns a bounded number of rows, and the data is never sorted. Ratings on a short scale
are resolved in the first pass; continuous values need one to three more.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, log1p, signum

from evenkeel.functions.columns import is_finite
from evenkeel.operators.reshape import unpivot_measures
from evenkeel.workspace import materialize, create_small_dataframe

# First-pass spans are 0.4% wide: about 2,400 cover 0 to 10,000, and 364,000 cover all doubles.
_FIRST_PASS_RESOLUTION = 256
_NEW_SPANS_PER_PASS = 20_000


def _log_bin(value: Column) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in ``value``."""
    return floor(signum(value) * log1p(F.abs(value)) * _FIRST_PASS_RESOLUTION)


class Span(NamedTuple):
    low: float
    high: float
    size: int
    total: float
    band: int


class SpanSummary:
    """Summary of the finite values of one or more measures as sorted, non-overlapping spans.

    Args:
        df: has the columns ``measure``, ``value`` and ``weight`` (the value's frequency). It is
            scanned once per pass.
    """

    def __init__(self, df: DataFrame):
        value = col("value").cast("double")
        self._values = df.filter(is_finite("value")).withColumns(
            {"value": value, "band": _log_bin(value)}
        )
        self.spans: dict[str, list[Span]] = defaultdict(list)
        self._add(self._values.groupBy("measure", "band"))

    def _add(self, groups: GroupedData) -> None:
        stats_df = groups.agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("size"),
            F.sum(col("value") * col("weight")).alias("total"),
        )
        for measure, *span in stats_df.select("measure", *Span._fields).collect():
            self.spans[measure].append(Span(*span))
        for spans in self.spans.values():
            spans.sort()

    def split(self, targets: Mapping[str, Iterable[Span]]) -> bool:
        """Split the target spans into narrower ones. Return False if all are single-valued."""
        splittable = {
            (name, span)
            for name in targets
            for span in targets[name]
            if span.low < span.high
        }
        if not splittable:
            return False
        ranges_df = create_small_dataframe(
            self._values.sparkSession,
            [(name, span.band, span.low, span.high) for name, span in splittable],
            "measure string, band bigint, start double, stop double",
        )
        value = col("value")
        start = col("start")
        stop = col("stop")
        in_bounds = value.between(
            min(s.low for _, s in splittable), max(s.high for _, s in splittable)
        )
        candidates_df = self._values.filter(in_bounds).join(
            broadcast(ranges_df), ["measure", "band"]
        )
        num_bins = max(2, _NEW_SPANS_PER_PASS // len(splittable))
        bin_index = floor((value - start) / (stop - start) * num_bins)
        for name in targets:
            self.spans[name] = [
                span for span in self.spans[name] if (name, span) not in splittable
            ]
        self._add(
            candidates_df.filter(value.between(start, stop)).groupBy(
                "measure", "band", "start", bin_index
            )
        )
        return True

    def size(self, measure: str, upper_bound: float = math.inf) -> int:
        """Count all values, or those at or below an ``upper_bound`` returned by ``quantiles``."""
        return sum(
            span.size
            for span in self.spans.get(measure, ())
            if span.high <= upper_bound
        )

    def quantiles(self, probabilities: Sequence[Fraction]) -> dict[str, list[float]]:
        """Return exact quantiles for each non-empty measure.

        Each quantile is the smallest value with at least that fraction of values at or below it.
        """
        while True:
            quantile_spans = {
                name: _find_quantile_spans(spans, probabilities)
                for name, spans in self.spans.items()
            }
            if not self.split(quantile_spans):
                return {
                    name: [span.low for span in spans]
                    for name, spans in quantile_spans.items()
                }


def _find_quantile_spans(
    spans: Sequence[Span], probabilities: Sequence[Fraction]
) -> list[Span]:
    cumulative_counts = list(accumulate(span.size for span in spans))
    return [
        spans[bisect_left(cumulative_counts, math.ceil(p * cumulative_counts[-1]))]
        for p in probabilities
    ]


def summarize_measures(df: DataFrame, measures: Sequence[str]) -> SpanSummary:
    """Summarize several measures, materializing ``df`` first because each pass rescans it."""
    return SpanSummary(
        unpivot_measures(materialize(df), measures).withColumn("weight", lit(1))
    )
