"""Maintain a master table from two source tables bucketed identically on the join key.

An incoming row is shuffled once, when it is written to a bucket. After that, the master is joined
bucket by bucket with no exchange, and each batch reads and rewrites only the affected buckets.

Hot keys (those with too many responses for one bucket) and the null key are salted across several
buckets. A hot key's assessments are replicated once per salt.
"""

import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from evenkeel import filesystem
from evenkeel.config import get_shuffle_partitions
from evenkeel.functions.columns import (
    to_day,
    floating_columns,
    isin_null_safe,
    is_finite,
    named,
)
from evenkeel.operators.dedup import anti_join_by_fingerprint
from evenkeel.operators.enrich import alias_right_columns, find_join_key
from evenkeel.operators.skew import NUM_SALTS_COLUMN, find_hot_keys, left_join, row_hash
from evenkeel.sources.bucketed import BUCKET_COLUMN, BucketedTable
from evenkeel.sources.tables import read_profiles, read_responses
from evenkeel.sources.versions import Pointer
from evenkeel.workspace import (
    run_concurrently,
    materialize_with_metrics,
    new_output_path,
    release_materialized,
    create_small_dataframe,
    store,
)

_SALT_COLUMN = "_salt"
# Master buckets are double-buffered: writes alternate between slots 2 * bucket and 2 * bucket + 1.
_SLOT_COLUMN = "_slot"


@dataclass(frozen=True)
class _TableLayout:
    """Table metadata fixed by the first batch, plus the master's currently active ``slots``."""

    name: str
    key: str
    buckets: int
    schemas: list[str]
    slots: list[int]


class BucketedMaster:
    """Deduplicated responses and assessments stored under a folder, along with their left join.

    Each batch is committed atomically by writing a pointer last. Loads are idempotent, so a batch
    can be retried after a failure or resubmitted by mistake. Concurrent writers are not supported.

    The first batch fixes the schemas, join key, hot keys and bucket count. To change them, or to
    compact the files of many batches, load ``tables()`` into a new folder. Columns missing from a
    later batch are filled with null, and extra columns raise an error.

    Args:
        buckets: the number of buckets, by default one per shuffle partition. Each bucket should be
            sized for a single task.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self._spark, self._folder = spark, folder
        self._buckets = buckets or get_shuffle_partitions(spark)
        self._pointer = Pointer(spark, f"{folder}/_layout")

    def _state(self) -> tuple[int, _TableLayout]:
        last_batch_id, layout = self._pointer.read()
        if layout is None:
            raise FileNotFoundError(f"{self._folder} has had no delivery.")
        return last_batch_id, _TableLayout(**layout)

    def _first_layout(
        self, responses: DataFrame, assessments: DataFrame
    ) -> _TableLayout:
        join_key = find_join_key(responses, assessments)
        if (
            join_key is None
            or responses.schema[join_key].dataType
            != assessments.schema[join_key].dataType
        ):
            raise ValueError(
                "Buckets need a candidate key that both tables have, with one type."
            )
        hot_keys_df = find_hot_keys(responses, [join_key], self._buckets)
        empty_df = responses.limit(0).select(
            join_key, lit(1).cast("bigint").alias(NUM_SALTS_COLUMN)
        )
        store(
            empty_df if hot_keys_df is None else hot_keys_df, f"{self._folder}/hot_keys"
        )
        schemas = [df.schema.toNullable().toDDL() for df in (responses, assessments)]
        return _TableLayout(
            f"evenkeel_{uuid.uuid4().hex}", join_key, self._buckets, schemas, []
        )

    def _sides(self, layout: _TableLayout) -> list[BucketedTable]:
        return [
            BucketedTable(
                self._spark,
                f"{self._folder}/{table_name}",
                f"{layout.name}_{table_name}",
                StructType.fromDDL(schema).add(_SALT_COLUMN, "integer"),
                [layout.key, _SALT_COLUMN],
                layout.buckets,
            )
            for table_name, schema in zip(("responses", "assessments"), layout.schemas)
        ]

    def _salted(
        self, df: DataFrame, layout: _TableLayout, replicate: bool
    ) -> DataFrame:
        """Assign each row one of its key's salts, or replicate it across all of them.

        Hot keys are few by design, so they are safe to broadcast.
        """
        hot_keys_df = self._spark.read.parquet(
            filesystem.escape_glob(f"{self._folder}/hot_keys")
        )
        is_null_key = named(layout.key).isNull()
        num_salts = when(is_null_key, layout.buckets).otherwise(
            coalesce(NUM_SALTS_COLUMN, lit(1))
        )
        single_salt = array(pmod(row_hash(df), num_salts))
        all_salts = sequence(lit(0), num_salts - 1)
        salts = (
            when(~is_null_key & lit(replicate), all_salts)
            .otherwise(single_salt)
            .cast("array<int>")
        )
        joined_df = left_join(df, broadcast(hot_keys_df), [layout.key])
        return joined_df.withColumn(_SALT_COLUMN, explode(salts)).drop(NUM_SALTS_COLUMN)

    def _take_in(
        self,
        layout: _TableLayout,
        batch_id: int,
        table: BucketedTable,
        df: DataFrame,
        replicate: bool,
    ) -> set[int]:
        """Append the rows not already in ``table`` and return the buckets written to."""
        if unknown_columns := set(df.columns) - set(table.schema.names):
            raise ValueError(
                f"The stored table lacks {', '.join(sorted(unknown_columns))}."
            )
        conformed_df = df.to(StructType(table.schema.fields[:-1])).distinct()
        salted_df = self._salted(conformed_df, layout, replicate)
        batch_df, (buckets,) = materialize_with_metrics(
            salted_df, collect_set(table.bucket())
        )
        new_df = batch_df
        if batch_id > 1 and buckets:
            unmatched_df = anti_join_by_fingerprint(
                batch_df, table.read(batch_id - 1, buckets)
            )
            new_df, (buckets,) = materialize_with_metrics(
                unmatched_df, collect_set(table.bucket())
            )
        table.write(new_df, batch_id)
        release_materialized(batch_df, new_df)
        return set(buckets)

    def _join(
        self, layout: _TableLayout, max_batch_id: int, buckets: Collection[int] | None
    ) -> DataFrame:
        left_df, right_df = (
            table.read(max_batch_id, buckets) for table in self._sides(layout)
        )
        if layout.key in floating_columns(right_df):
            right_df = right_df.filter(is_finite(layout.key))
        join_keys = [layout.key, _SALT_COLUMN]
        aliased_df = right_df.select(
            *join_keys,
            *alias_right_columns(left_df, right_df.drop(*join_keys, BUCKET_COLUMN)),
        )
        return left_join(left_df, aliased_df.hint("merge"), join_keys).drop(
            _SALT_COLUMN
        )

    def joined(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Compute the join from the two source tables, for the given buckets or for all of them."""
        last_batch_id, layout = self._state()
        return self._join(layout, last_batch_id, buckets).drop(BUCKET_COLUMN)

    def deliver(self, responses: DataFrame, assessments: DataFrame) -> list[int]:
        """Append a batch to both tables and return the master buckets that were recomputed."""
        last_batch_id, saved_layout = self._pointer.read()
        layout = (
            _TableLayout(**saved_layout)
            if saved_layout
            else self._first_layout(responses, assessments)
        )
        load_args = zip(self._sides(layout), (responses, assessments), (False, True))
        response_buckets, assessment_buckets = run_concurrently(
            self._spark,
            *(
                partial(self._take_in, layout, last_batch_id + 1, *args)
                for args in load_args
            ),
        )

        slots = {slot // 2: slot for slot in layout.slots}
        affected_buckets = sorted(
            response_buckets | (assessment_buckets & slots.keys())
        )
        slots |= {
            bucket: slots.get(bucket, 2 * bucket + 1) ^ 1 for bucket in affected_buckets
        }
        if affected_buckets:
            is_odd_slot = isin_null_safe(
                BUCKET_COLUMN,
                [bucket for bucket in affected_buckets if slots[bucket] % 2],
            )
            slot = 2 * col(BUCKET_COLUMN) + is_odd_slot.cast("int")
            master_df = (
                self._join(layout, last_batch_id + 1, affected_buckets)
                .withColumn(_SLOT_COLUMN, slot)
                .drop(BUCKET_COLUMN)
            )
            writer = master_df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                f"{self._folder}/master", mode="overwrite", partitionBy=_SLOT_COLUMN
            )
        self._pointer.write(
            last_batch_id + 1, asdict(replace(layout, slots=sorted(slots.values())))
        )
        return affected_buckets

    def master(self) -> DataFrame:
        """Read the stored join. It stays valid during the next batch and until the one after."""
        layout = self._state()[1]
        paths = [
            filesystem.escape_glob(f"{self._folder}/master/{_SLOT_COLUMN}={slot}")
            for slot in layout.slots
        ]
        if not paths:
            return create_small_dataframe(self._spark, [], self.joined().schema)
        return self._spark.read.parquet(*paths)

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the deduplicated responses and assessments from all batches."""
        last_batch_id, layout = self._state()
        responses, replicated_df = (
            table.read(last_batch_id) for table in self._sides(layout)
        )
        assessments = replicated_df.filter(
            (col(_SALT_COLUMN) == 0) | named(layout.key).isNull()
        )
        return responses.drop(_SALT_COLUMN, BUCKET_COLUMN), assessments.drop(
            _SALT_COLUMN, BUCKET_COLUMN
        )


def bucketed_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a bucketed master, loading the last day's responses as a second batch."""
    responses = read_responses(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    day = unix_date(to_day("received_at"))
    is_last_day = day.eqNullSafe(responses.agg(F.max(day)).first()[0])
    master_table = BucketedMaster(spark, new_output_path(spark, "bucketed"))
    master_table.deliver(responses.filter(~is_last_day), profiles)
    master_table.deliver(responses.filter(is_last_day), profiles.limit(0))
    return master_table.master()
