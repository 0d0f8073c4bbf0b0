"""Keyed merge-on-read tables whose update cost scales with the change, not the table size.

Each update is written as a new layer of Parquet files, and readers merge the layers. The newest
layers are periodically compacted into one, so a row is rewritten a logarithmic number of times. A
small manifest lists the active layers and is written last, which makes updates atomic even after a
crash. Compacted layers are retained for many updates before their folders are reused, so that
in-flight readers can finish. Each table supports a single writer at a time.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from evenkeel import filesystem
from evenkeel.functions.columns import named
from evenkeel.sources.versions import Pointer
from evenkeel.workspace import create_small_dataframe, store

# Layer sequence number that ``resolve`` can use to order rows; higher is newer.
LAYER_COLUMN = "_layer"
MAX_LAYERS = 12
RETENTION_UPDATES = 24

Resolver = Callable[[DataFrame], DataFrame]


class _Layer(NamedTuple):
    folder: int
    rows: int
    # The table version at which compaction replaced this layer.
    retired: int | None = None


def keep_latest_by(keys: Sequence[str]) -> Resolver:
    """Return a resolver that keeps the row from the newest layer for each key (upsert)."""

    def resolve(df: DataFrame) -> DataFrame:
        row_struct = struct(
            *(named(name) for name in df.columns if name != LAYER_COLUMN)
        )
        return (
            df.groupBy(*keys)
            .agg(max_by(row_struct, LAYER_COLUMN).alias("_row"))
            .select("_row.*")
        )

    return resolve


class LayeredTable:
    """A merge-on-read table that is updated by appending layers.

    Args:
        resolve: merges rows from several layers into the table's rows. It must be associative:
            resolving some of the layers beforehand must not change the result.
        order: columns to sort each file by, to enable data skipping.
        resting: number of later updates and compactions for which a ``read`` result stays valid.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        resolve: Resolver,
        order: Sequence[str] = (),
        resting: int = RETENTION_UPDATES,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._resolve = resolve
        self._order = list(order)
        self._resting = resting
        self._pointer = Pointer(spark, f"{path}/_layers")

    def _manifest(self) -> tuple[int, list[_Layer], list[_Layer]]:
        """Return the current version, the active layers and the retired layers still retained."""
        version, entries = self._pointer.read([])
        layers = [_Layer(*entry) for entry in entries]
        retained = [
            layer
            for layer in layers
            if layer.retired and version - layer.retired < self._resting
        ]
        return version, [layer for layer in layers if not layer.retired], retained

    def _commit(self, version: int, layers: Sequence[_Layer]) -> None:
        self._pointer.write(version, layers)

    def _folder(self, number: int) -> str:
        return f"{self._path}/layer-{number}"

    def _write(self, df: DataFrame, layers_in_use: Sequence[_Layer]) -> _Layer:
        """Write a layer to the first unused folder, so that expired layers do not accumulate."""
        folder = next(
            n for n in count() if all(layer.folder != n for layer in layers_in_use)
        )
        df = df.select(*map(named, self._schema.names))
        sorted_df = df.sortWithinPartitions(*self._order) if self._order else df
        return _Layer(folder, store(sorted_df, self._folder(folder)).count())

    def _resolved(self, layers: Sequence[_Layer]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        layer_dfs = [
            reader.parquet(filesystem.escape_glob(self._folder(layer.folder)))
            for layer in layers
        ]
        if len(layer_dfs) < 2:
            return (
                layer_dfs[0]
                if layer_dfs
                else create_small_dataframe(self._spark, [], self._schema)
            )
        tagged_dfs = (
            df.withColumn(LAYER_COLUMN, lit(index))
            for index, df in enumerate(layer_dfs)
        )
        resolved_df = self._resolve(reduce(DataFrame.union, tagged_dfs))
        return resolved_df.select(*map(named, self._schema.names))

    def is_empty(self) -> bool:
        return not self._manifest()[1]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that stays valid for the next ``resting`` updates."""
        return self._resolved(self._manifest()[1])

    def add(self, df: DataFrame) -> None:
        """Write ``df`` as the newest layer. Its rows must already be resolved among themselves."""
        version, layers, retained = self._manifest()
        new_layer = self._write(df, layers + retained)
        if not new_layer.rows:
            return
        layers.append(new_layer)
        self._commit(version + 1, layers + retained)
        if len(layers) > MAX_LAYERS:
            # Compact an older layer only if it is at most twice the size of all newer ones.
            first = len(layers) - 2
            while first and layers[first - 1].rows <= 2 * sum(
                layer.rows for layer in layers[first:]
            ):
                first -= 1
            self.compact(first)

    def compact(self, first: int = 0) -> None:
        """Merge the layers from index ``first`` on. Merging all (default) avoids read shuffles."""
        version, layers, retained = self._manifest()
        if len(layers) > first + 1:
            merged = self._write(self._resolved(layers[first:]), layers + retained)
            retired = [layer._replace(retired=version + 1) for layer in layers[first:]]
            self._commit(version + 1, [*layers[:first], merged, *retained, *retired])
