"""Five-stage pipeline that turns raw documents into sharded training text.

Each stage consumes the previous stage's output. All but the last preserve the input schema.
``run`` materializes each stage's output in the shared folder, so losing an executor recomputes at
most part of one stage. When run as a script, it writes one directory per shard, in mix order.

Every stage treats null text as empty, returns an empty result for empty input, and passes through
the columns it does not use, regardless of their names.
"""

import argparse
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from evenkeel.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from evenkeel.llm.tasks import settle
from evenkeel.workspace import release_materialized, get_shared_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels in ``sf_dir``.

    Documents with no words are kept. Duplicate rows are either all kept or all dropped.
    """
    chain = queries.train_toxicity_chain(spark, sf_dir)
    return toxicity.drop_toxic(
        docs, chain, queries.REJECTED_CATEGORIES, queries.TOXICITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Null ids sort last, and all documents with no words form a single cluster.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def reject_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near match of a benchmark item in ``sf_dir``.

    Documents with no words are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_benchmark(spark, sf_dir)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample whole documents so that each source reaches its target weight.

    Rows are returned in mix order. Null counts as a source; documents with no words are dropped.
    """
    return mixing.apply_mix(docs, queries.plan_weighted_mix(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``position`` in the mix and map it to one of eight byte-balanced shards.

    Sharding by position spreads copies of a document across shards. The slot map for ``sf_dir`` is
    persisted in the shared folder, and later runs change it only as needed. Any existing
    ``position``, ``virtual_slot``, ``shard`` and ``map_version`` columns are overwritten.
    """
    slot_map_dir = f"{get_shared_folder(spark)}/slot-maps-{sha256(str(sf_dir).encode()).hexdigest()[:16]}"
    positioned_df = sharding.with_storage_position(docs)
    slot_map = sharding.update_slot_map(
        positioned_df, queries.SHARDS, slot_map_dir, "position"
    )
    sharded_df = sharding.assign_shards(positioned_df, slot_map, "position")
    return sharded_df.withColumn("map_version", lit(slot_map.version))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", reject_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return them with a ``shard`` column."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = settle(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the shards")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    sharding.write_sorted_shards(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
