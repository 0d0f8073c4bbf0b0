"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its documents, shuffled once per epoch. A document's virtual finish time
is its source's cumulative word count, including the document itself, divided by the source's weight
(Demers, Keshav and Shenker, 1989). When sorted by finish time, every prefix of the mix contains the
sources in proportion, and an exhausted source's share is redistributed to the others. The mix is
the longest prefix within the budget.

A long document that straddles its source's target would leave the source well below that target.
To fill the gap, the epoch is scheduled shortest first from that document on.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from evenkeel.llm.running import with_running_totals
from evenkeel.llm.tasks import WORD_PATTERN, document_key, settle, temp_column_name
from evenkeel.operators.skew import lookup_join


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix. Contains only metadata, not document text.

    Attributes:
        documents: ``key``, ``doc_id``, ``source`` and ``size`` in words.
        sources: ``source``, ``weight``, ``source_size`` and the ``target`` word count.
        schedule: one row per use of a document, with ``key``, ``doc_id``, ``size``, ``epoch``,
            the virtual ``finish`` time, and the zero-based ``position`` in the mix.
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def uses(self) -> DataFrame:
        """Count how many ``times`` each scheduled ``key`` appears in the mix."""
        return self.schedule.groupBy("key").agg(count("*").alias("times"))

    def report(self) -> DataFrame:
        """Return each document with its source's size and target, and its words ``taken``."""
        usage_df = self.documents.join(self.uses(), "key", "left")
        joined_df = lookup_join(
            usage_df,
            self.sources,
            ["source"],
            nulls_match=True,
            left_keys=self.documents,
        )
        taken = (coalesce("times", lit(0)) * col("size")).alias("taken")
        return joined_df.select(
            "doc_id", "size", "source_size", "target", taken, "source", "weight"
        )


def cycling_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = settle(
        docs.select("source", isnull("source").alias("unnamed")).distinct()
    )
    ranked_df = with_running_totals(sources, ["unnamed", "source"], rank=lit(1))
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked_df.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: int
) -> float:
    """Find the water-filling level at which ``min(level * weight, cap)`` sums to the budget."""
    cap = max_epochs * col("source_size")
    level = 0.0
    while True:
        is_capped = cap <= level * col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-12):
            return level
        level = next_level


def _with_cumulative_words(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``served``, the source's cumulative word count up to and including each row."""
    totals_df = with_running_totals(
        df, ["source", "epoch", *order_cols], through=col("size")
    )
    return totals_df.withColumn("served", col("through") - col("start")).drop("through")


def _virtual_finish_times(
    documents: DataFrame, sources: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    # Running totals are global, so each queue is offset by all epochs of the preceding sources.
    queue_words = max_epochs * col("source_size")
    queues_df = with_running_totals(
        sources.filter(col("weight") > 0), ["source"], end=queue_words
    )
    start = (col("end") - queue_words).alias("start")
    queues_df = settle(queues_df.select("source", "weight", "target", start))
    joined_df = lookup_join(
        documents.filter(col("size") > 0), queues_df, ["source"], nulls_match=True
    )
    epochs_df = joined_df.dropna(subset="start").withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    shuffled_df = _with_cumulative_words(
        epochs_df.withColumn("draw", xxhash64(lit(seed), "epoch", "key")), ["draw"]
    )
    delay = when(col("served") > col("target"), col("size")).otherwise(0)
    reordered_df = _with_cumulative_words(
        shuffled_df.withColumn("delay", delay).drop("served"), ["delay", "draw"]
    )
    finish = col("served") / col("weight")
    return reordered_df.select(
        "key", "doc_id", "size", "epoch", "draw", finish.alias("finish")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Schedule whole documents so each source contributes roughly its share of ``budget`` words.

    Null is treated as a separate source. Rows are deduplicated by id, source and text. Documents
    without words and sources without a positive weight are never selected. The schedule is
    deterministic for a given input and seed: ties in finish time are broken by the hash used to
    shuffle the documents. Empty input gives an empty mix.

    Args:
        docs: documents with a ``source`` column.
        weights: ``source`` and ``weight``. If a source has several weights, the largest is used.
        budget: the maximum word count of the mix; defaults to the total over all documents.
        max_epochs: the maximum number of times a document may be used.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1.")
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    key = document_key("source").alias("key")
    documents = settle(docs.select(key, "doc_id", "source", size).distinct())
    sizes_df = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    max_weights_df = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted_df = lookup_join(
        sizes_df, max_weights_df, ["source"], nulls_match=True, left_keys=max_weights_df
    )
    sources = settle(weighted_df.withColumn("weight", greatest("weight", lit(0.0))))
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0

    allocation = _solve_words_per_weight(sources, budget, max_epochs) * col("weight")
    target = least(allocation, (max_epochs * col("source_size")).cast("double"))
    sources = sources.withColumn("target", target)

    finish_times_df = _virtual_finish_times(documents, sources, max_epochs, seed)
    totals_df = with_running_totals(
        finish_times_df, ["finish", "draw"], words=col("size"), position=lit(1)
    )
    schedule = totals_df.filter(col("words") <= budget).select(
        "key",
        "doc_id",
        "size",
        "epoch",
        "finish",
        (col("position") - 1).alias("position"),
    )
    return MixPlan(documents, sources, schedule)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs``, one per scheduled use, sorted by position in the mix."""
    key_col = temp_column_name(docs)
    position_col = f"{key_col}_position"
    deduped_df = docs.withColumn(key_col, document_key("source")).dropDuplicates(
        [key_col]
    )
    scheduled_df = deduped_df.join(
        plan.schedule.select("key", "position").toDF(key_col, position_col), key_col
    )
    return scheduled_df.orderBy(position_col).drop(key_col, position_col)
