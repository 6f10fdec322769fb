"""Upserts into plain Parquet, for clusters that have no table format with MERGE."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from seatwise.functions.months import month_number
from seatwise.session import broadcast_if_small, checkpointed
from seatwise.sources.files import read_parquet
from seatwise.sources.folders import CommitLog, Location, generate_unique_name

# Number of hash partitions for tables not keyed by month. The count is fixed when a table is created.
BUCKETS_SETTING = "spark.seatwise.stateBuckets"
DEFAULT_BUCKETS = 16

_PARTITION_COLUMN = "key_part"
_LAYER_PREFIX = "rows"
# Months this far apart share a partition, which bounds the partition count even with invalid dates.
_MONTH_CYCLE = 120
_COMPACTION_SIZE_RATIO = 3
_MAX_FILTER_VALUES = 200


class KeyedTable:
    """A persisted table with one current row per non-null key.

    An upsert writes only the incoming rows, as a new layer in a separate folder, and then records that layer
    in the commit log; a row supersedes rows with the same key in older layers. An interrupted run therefore
    leaves the table unchanged. Once ``max_layers`` is reached, the newest layers are compacted into one.

    Every layer is partitioned: by month if that is one of the keys, and otherwise by a hash of the first key.
    Lookups use partition pruning. Within each partition, files are sorted by the key columns in ``sort_by``,
    so a lookup of a few accounts can also skip pages using Parquet statistics.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
        max_layers: int = 8,
    ) -> None:
        self._folder = folder
        self._keys = list(keys)
        self._sort_by = list(sort_by)
        self._max_layers = max_layers
        self._journal = CommitLog(folder)
        configured_buckets = int(
            folder.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        self._buckets = self._journal.latest().get("buckets", configured_buckets)

    @property
    def version(self) -> int:
        """The number of commits; 0 for a table that does not exist yet."""
        return len(self._journal)

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata stored with the latest commit, such as the writer's source offset."""
        return self._journal.latest().get("notes", {})

    def read(self, back: int = 0) -> DataFrame:
        """Return the current snapshot, or the snapshot from ``back`` commits ago."""
        base_df, *deltas = self._layers(back)
        if not deltas:
            return base_df
        unchanged_df = base_df.join(
            reduce(DataFrame.unionByName, deltas), self._keys, "left_anti"
        )
        return unchanged_df.unionByName(self._newest(deltas)).select(base_df.columns)

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the current rows matching ``wanted``, whose columns must be keys and include the partition key.

        ``wanted`` is evaluated more than once. If it is small, the stored rows are not shuffled.
        """
        return self._newest(self._layers(wanted=wanted), wanted)

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        return self._layers()[-1]

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``rows``."""
        self._commit([self._write(rows)], rows.schema, notes)

    def upsert(self, rows: DataFrame, **notes: Any) -> None:
        """Insert or replace rows, which must have unique keys."""
        with self.upserting(rows, **notes):
            pass

    @contextmanager
    def upserting(self, rows: DataFrame, **notes: Any) -> Iterator[DataFrame]:
        """Stage rows and yield the written data. Commit only if the block exits without error."""
        layers = self._journal.latest().get("layers", [])
        if len(layers) >= self._max_layers:
            layers = self._folded(layers)
        new_layer = self._write(rows)
        yield self._layer(new_layer, rows.schema)
        self._commit([*layers, new_layer], rows.schema, notes)

    def merge(
        self,
        rows: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Upsert rows that may be stale or have duplicate keys. ``deduplicate`` selects the row to keep per key."""
        rows = deduplicate(rows)
        if self.version:
            rows = checkpointed(rows)
            keys_df = rows.select(self._keys)
            # Including superseded rows from older layers is safe: deduplication already ranked their successors higher.
            existing_df = _semi_join(
                reduce(DataFrame.unionByName, self._layers(wanted=keys_df)), keys_df
            )
            rows = deduplicate(rows.unionByName(existing_df))
        self.upsert(rows, **notes)

    def superseded(self) -> list[Location]:
        """Return the layer folders not referenced by the current or previous version.

        The table never deletes files. These folders may be removed while no job is using the table.
        """
        referenced_layers = {
            name
            for back in (0, 1)
            for name in self._journal.latest(back).get("layers", [])
        }
        all_layers = {
            name for name in self._folder.children() if name.startswith(_LAYER_PREFIX)
        }
        return [self._folder / name for name in sorted(all_layers - referenced_layers)]

    def _folded(self, layers: Sequence[str]) -> list[str]:
        """Compact the newest layers into one, stopping before a layer much larger than their combined size.

        This avoids rewriting the bulk of a table until its deltas have grown to a comparable size.
        """
        sizes = [(self._folder / name).size() for name in layers]
        start = max(len(layers) - 2, 0)
        while start > 0 and sizes[start - 1] <= _COMPACTION_SIZE_RATIO * sum(
            sizes[start:]
        ):
            start -= 1
        return [*layers[:start], self._write(self._newest(self._layers()[start:]))]

    def _commit(
        self, layers: Sequence[str], schema: StructType, notes: dict[str, Any]
    ) -> None:
        self._journal.append(
            {
                "layers": layers,
                "notes": notes,
                "buckets": self._buckets,
                "schema": schema.jsonValue(),
            }
        )

    def _partition(self) -> Column:
        if "month" in self._keys:
            return pmod(month_number(col("month")), _MONTH_CYCLE)
        return pmod(xxhash64(self._keys[0]), self._buckets).cast("int")

    def _write(self, rows: DataFrame) -> str:
        """Write a layer and return its name. Rebalancing avoids small files and splits skewed partitions."""
        name = generate_unique_name(_LAYER_PREFIX)
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, self._partition()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df.sortWithinPartitions(
            _PARTITION_COLUMN, *self._sort_by
        ).write.partitionBy(_PARTITION_COLUMN).parquet((self._folder / name).path)
        return name

    def _layers(
        self, back: int = 0, wanted: DataFrame | None = None
    ) -> list[DataFrame]:
        """Read the layers, oldest first, pruning partitions and pages by the keys in ``wanted`` if given."""
        commit = self._journal.latest(back)
        if not commit:
            raise FileNotFoundError(f"No finished write in {self._folder.path}")
        schema = StructType.fromJson(commit["schema"])
        predicate = None if wanted is None else self._touched_by(wanted)
        return [self._layer(name, schema, predicate) for name in commit["layers"]]

    def _layer(
        self, name: str, schema: StructType, predicate: Column | None = None
    ) -> DataFrame:
        rows = read_parquet(
            self._folder / name,
            StructType([*schema, StructField(_PARTITION_COLUMN, IntegerType())]),
        )
        return (rows if predicate is None else rows.filter(predicate)).drop(
            _PARTITION_COLUMN
        )

    def _touched_by(self, wanted: DataFrame) -> Column:
        """Build a predicate that keeps all rows matching ``wanted``. Unpartitioned layers skip partition pruning."""
        partitions = wanted.agg(collect_set(self._partition())).first()[0]
        predicate = (
            col(_PARTITION_COLUMN).isin(partitions) | col(_PARTITION_COLUMN).isNull()
        )
        for name in [name for name in self._sort_by if name in wanted.columns]:
            # Cast to string because PySpark cannot pass dates such as the placeholder 0001-01-01 back to the JVM.
            distinct_df = (
                wanted.select(name).distinct().select(col(name).cast("string"))
            )
            values = [row[name] for row in distinct_df.take(_MAX_FILTER_VALUES + 1)]
            if len(values) <= _MAX_FILTER_VALUES:
                predicate &= col(name).isin(values)
        return predicate

    def _newest(
        self, layers: Sequence[DataFrame], wanted: DataFrame | None = None
    ) -> DataFrame:
        indexed_layers = [
            layer.withColumn("layer_no", lit(index))
            for index, layer in enumerate(layers)
        ]
        rows = reduce(DataFrame.unionByName, indexed_layers)
        if wanted is not None:
            rows = _semi_join(rows, wanted)
        if len(layers) > 1:
            latest_layer_no = F.max("layer_no").over(Window.partitionBy(self._keys))
            rows = rows.withColumn(
                "is_current", col("layer_no") == latest_layer_no
            ).filter("is_current")
        return rows.select(layers[0].columns)


def _semi_join(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    return rows.join(broadcast_if_small(wanted), wanted.columns, "left_semi")
