"""Hash sharding with a fixed set of virtual slots.

Records are hashed into a few thousand slots, and a small versioned map assigns each slot to a
shard. A record's slot does not depend on the number of shards, so rebalancing updates only a few
map entries and moves only the records in those slots.
"""

import heapq
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from evenkeel import filesystem
from evenkeel.functions.columns import named
from evenkeel.llm.running import with_running_totals
from evenkeel.llm.tasks import document_key, settle
from evenkeel.workspace import create_small_dataframe, store

VIRTUAL_SLOTS = 4096
_UNASSIGNED = -1


def record_size() -> Column:
    """Return a document's size in a shard: the bytes of its text plus a one-byte terminator."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment.

    Attributes:
        shard_of: the shard assigned to each slot.
        scattered: hashes of the groups that were too large for one shard. Only these groups are
            hashed into slots by record key instead of by group key.
    """

    version: int
    shards: int
    shard_of: tuple[int, ...]
    scattered: tuple[int, ...] = ()

    def is_scattered(self, group: Column) -> Column:
        return xxhash64(group).isin(list(self.scattered))

    def slot(self, group: Column, record: Column) -> Column:
        num_slots = len(self.shard_of)
        group_slot = pmod(xxhash64(group), lit(num_slots))
        record_slot = pmod(xxhash64(lit(num_slots), record), lit(num_slots))
        return (
            when(self.is_scattered(group), record_slot)
            .otherwise(group_slot)
            .cast("int")
        )

    def shard(self, slot: Column) -> Column:
        return lit(np.array(self.shard_of, np.int32))[slot]

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose shard has changed since ``previous``."""
        return np.flatnonzero(np.not_equal(self.shard_of, previous.shard_of)).tolist()


def _assign_slots(shard_of: np.ndarray, loads: np.ndarray, num_shards: int) -> None:
    """Greedily assign each unassigned slot, largest first, to the least-loaded shard."""
    is_assigned = shard_of != _UNASSIGNED
    shard_loads = np.bincount(shard_of[is_assigned], loads[is_assigned], num_shards)
    heap = sorted(zip(shard_loads.tolist(), range(num_shards)))
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -loads[slot]):
        shard_load, shard_of[slot] = heap[0]
        heapq.heapreplace(heap, (shard_load + loads[slot], int(shard_of[slot])))


def _rebalance_slots(
    shard_of: np.ndarray, loads: np.ndarray, num_shards: int, tolerance: float
) -> None:
    """Move slots to the least-loaded shard until skew is within tolerance or no move reduces it."""
    shard_loads = np.bincount(shard_of, loads, num_shards)
    while np.ptp(shard_loads) > tolerance * shard_loads.mean():
        gaps = shard_loads[shard_of] - shard_loads.min()
        gains = loads * (gaps - loads)
        slot = gains.argmax()
        target_shard = shard_loads.argmin()
        if gains[slot] <= 0.1:
            break
        shard_loads[shard_of[slot]] -= loads[slot]
        shard_loads[target_shard] += loads[slot]
        shard_of[slot] = target_shard


def _collect_slot_bytes(
    df: DataFrame, slot_map: SlotMap, group: Column, record: Column, size: Column
) -> np.ndarray:
    loads = np.zeros(len(slot_map.shard_of))
    for slot, total in (
        df.groupBy(slot_map.slot(group, record)).agg(F.sum(size)).collect()
    ):
        loads[slot] = total
    return loads


def _find_oversized_groups(
    df: DataFrame, loads: np.ndarray, num_shards: int, group: Column, size: Column
) -> set[int]:
    """Return the hashes of groups above the mean shard size, always fewer than ``num_shards``."""
    limit = loads.sum() / num_shards
    if not (hot_slots := np.flatnonzero(loads > limit).tolist()):
        return set()
    candidates = df.filter(pmod(xxhash64(group), lit(len(loads))).isin(hot_slots))
    sizes = candidates.groupBy(xxhash64(group)).agg(F.sum(size).alias("bytes"))
    return {
        group_hash
        for group_hash, _ in sizes.filter(col("bytes") > float(limit)).collect()
    }


def balance_shards(
    df: DataFrame,
    num_shards: int,
    current: SlotMap | None = None,
    *,
    group: str | Column = "doc_id",
    record: Column | None = None,
    size: Column | None = None,
    slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return an initial slot map, or the version after ``current``, that balances bytes per shard.

    Only per-slot byte totals are collected. A new version moves a slot only if its shard was
    removed or the move reduces skew. Rows with the same group key, including null, are co-located
    unless the group alone would overflow a shard. Identical rows are always co-located.
    For empty input, slots are distributed evenly.

    Args:
        group: the sharding key, which is hashed into a slot.
        record: the key that distinguishes rows within a group. Defaults to the ID and text.
        size: the row size in bytes. Defaults to ``record_size``.
        slots: the number of slots in an initial map. Should be many times ``num_shards``.
        tolerance: the spread in shard sizes, as a fraction of the mean, allowed before slots move.
    """
    current = current or SlotMap(0, num_shards, (_UNASSIGNED,) * slots)
    if not 0 < num_shards <= len(current.shard_of):
        raise ValueError("There must be at least one shard, and a slot for each.")
    columns = (
        named(group),
        document_key() if record is None else record,
        record_size() if size is None else size,
    )
    loads = _collect_slot_bytes(df, current, *columns)
    oversized = _find_oversized_groups(df, loads, num_shards, columns[0], columns[2])
    if oversized - set(current.scattered):
        current = replace(
            current, scattered=tuple(sorted({*current.scattered, *oversized}))
        )
        loads = _collect_slot_bytes(df, current, *columns)

    # Give empty slots a small weight so that future records are also distributed evenly.
    loads += 0.5
    shard_of = np.array(current.shard_of)
    shard_of[shard_of >= num_shards] = _UNASSIGNED
    _assign_slots(shard_of, loads, num_shards)
    _rebalance_slots(shard_of, loads, num_shards, tolerance)
    return SlotMap(
        current.version + 1, num_shards, tuple(shard_of.tolist()), current.scattered
    )


def save_slot_map(spark: SparkSession, directory: str, slot_map: SlotMap) -> None:
    """Save a slot map version. Raises if a different map is already stored under that version."""
    path = f"{directory}/version-{slot_map.version:06d}.json"
    if _read_slot_map(spark, path) not in (None, slot_map):
        raise FileExistsError(f"{path} holds another map.")
    filesystem.write_json(spark, path, asdict(slot_map))


def _read_slot_map(spark: SparkSession, path: str) -> SlotMap | None:
    stored = filesystem.read_json(spark, path)
    if stored is None:
        return None
    return SlotMap(
        **stored | {name: tuple(stored[name]) for name in ("shard_of", "scattered")}
    )


def load_slot_map(
    spark: SparkSession, directory: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version, by default the latest fully written one. Return None if missing."""
    prefix = "version-" if version is None else f"version-{version:06d}."
    names = [
        name
        for name in filesystem.list_entry_names(spark, directory)
        if name.startswith(prefix)
    ]
    maps = (
        _read_slot_map(spark, f"{directory}/{name}")
        for name in sorted(names, reverse=True)
    )
    return next(filter(None, maps), None)


def update_slot_map(
    df: DataFrame, num_shards: int, directory: str, group: str | Column
) -> SlotMap:
    """Rebalance the latest stored slot map for ``df`` and save a new version if it changed."""
    current = load_slot_map(df.sparkSession, directory)
    rebalanced = balance_shards(df, num_shards, current, group=group)
    if current and replace(rebalanced, version=current.version) == current:
        return current
    save_slot_map(df.sparkSession, directory, rebalanced)
    return rebalanced


def with_storage_position(df: DataFrame) -> DataFrame:
    """Add or replace a zero-based ``position`` column, ordered by file path and row index.

    A sorted table's order is preserved in its Parquet file names, although Spark reads the files
    in a different order. A DataFrame not backed by such files is materialized first. Only the
    per-file row counts go through a single task.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.select(metadata.file_path, metadata.row_index, struct("*"))
    except AnalysisException:
        return with_storage_position(settle(df))
    indexed_df = indexed_df.toDF("file", "index", "row")
    file_counts = indexed_df.groupBy("file").count()
    offset = F.sum("count").over(Window.partitionBy(lit(0)).orderBy("file")) - col(
        "count"
    )
    joined_df = indexed_df.join(
        settle(file_counts.withColumn("before", offset)), "file"
    )
    data_cols = (col("row")[name].alias(name) for name in df.drop("position").columns)
    return joined_df.select(
        *data_cols, (col("before") + col("index")).alias("position")
    )


def write_sorted_shards(sharded_df: DataFrame, directory: str) -> None:
    """Write one directory per shard, with rows sorted by ``position`` across files in name order."""
    partitioned_df = sharded_df.repartitionByRange("shard", "position")
    store(
        partitioned_df.sortWithinPartitions("shard", "position"), directory, ["shard"]
    )


def assign_shards(
    df: DataFrame,
    slot_map: SlotMap,
    group: str | Column = "doc_id",
    record: Column | None = None,
) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns, without a shuffle.

    ``group`` and ``record`` must match the keys that the map was balanced with.
    """
    slot = slot_map.slot(named(group), document_key() if record is None else record)
    slotted_df = df.withColumn("virtual_slot", slot)
    return slotted_df.withColumn("shard", slot_map.shard(col("virtual_slot")))


def with_shard_position(sharded_df: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``position`` within each shard, ordered by slot and then ID."""
    sort_cols = ["shard", "virtual_slot", "doc_id"]
    keyed_df = sharded_df.drop("position").select(*sort_cols, struct("*").alias("row"))
    numbered_df = with_running_totals(keyed_df, sort_cols, position=lit(1))
    start_rows = numbered_df.groupBy("shard").min("position").collect()
    starts = create_small_dataframe(
        sharded_df.sparkSession, start_rows, "shard int, start bigint"
    )
    position = (col("position") - col("start")).alias("position")
    return numbered_df.join(broadcast(starts), "shard").select("row.*", position)


def write_shards(
    docs: DataFrame, directory: str, num_shards: int, group: str | Column = "doc_id"
) -> SlotMap:
    """Rebalance from the latest stored slot map and write the documents as a new version.

    Data files are written to ``version=N/shard=K``, and the map is saved to ``maps`` only after
    they are complete. Earlier versions are retained, so readers always see a complete version.
    """
    spark = docs.sparkSession
    slot_map = balance_shards(
        docs, num_shards, load_slot_map(spark, f"{directory}/maps"), group=group
    )
    sharded_df = assign_shards(docs, slot_map, group).hint("rebalance", "shard")
    path = f"{directory}/version={slot_map.version}"
    sharded_df.write.parquet(path, mode="overwrite", partitionBy="shard")
    save_slot_map(spark, f"{directory}/maps", slot_map)
    return slot_map
