"""A merge-on-read Parquet table that supports upserts without a full rewrite."""

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from reeltally.sources import filesystem
from reeltally.sources.key_filter import SMALL_PAGE_OPTIONS, build_key_filter
from reeltally.sources.tables import literal_frame, read_table
from reeltally.sources.versions import Version, VersionedFolder

logger = logging.getLogger(__name__)

# A snapshot resets the table. A compacted snapshot holds the same rows as the preceding versions.
_SNAPSHOT = "snapshot"
_COMPACTED = "compacted"
_MERGED = "merged"
_VERSION = "_version"

# The snapshot is rewritten only once the deltas reach this fraction of its size.
_REWRITE_RATIO = 0.2


class KeyedTable:
    """A table with one row per non-null key, stored as a snapshot plus subsequent deltas.

    Each delivery is written as a delta, atomically and at most once per delivery name. Reads merge
    the deltas with the snapshot, keeping the latest row per key. If ``combine`` provides an
    aggregate for each non-key column, all rows of a key are aggregated instead. To limit read
    amplification, every ``compact_after`` deltas are compacted into a single delta or a new
    snapshot. All files are sorted by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        combine: Sequence[Column] = (),
        compact_after: int = 32,
    ) -> None:
        self.key = list(key)
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._schema = schema
        self._combine = combine
        self._compact_after = compact_after

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the result.

        ``matching`` filters on the first key column and, optionally, on others. Only rows that pass
        the filter from ``build_key_filter`` are shuffled, and a small key set reads few pages.
        """
        base = self._scan(self._snapshot())
        deltas = self._deliveries()
        if matching is None:
            return self._overlay(base, deltas, lambda df: df)
        if self._folder.latest() is None:
            return base
        first_key = self._schema[self.key[0]]
        prune = build_key_filter(
            matching.select(col(first_key.name).cast(first_key.dataType))
        )
        pruned = self._overlay(prune(base), deltas, prune)
        return pruned.join(matching.distinct(), matching.columns, "left_semi").select(
            base.columns
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table with ``df``, discarding earlier deliveries and freeing their names."""
        self._write(df, _SNAPSHOT)

    def has(self, delivery_name: str) -> bool:
        """Return whether the table contains a delivery with this name."""
        return self._find(delivery_name) is not None

    def delivered(self, delivery_name: str) -> DataFrame:
        """Return the rows written by the named delivery."""
        return self._scan(self._find(delivery_name))

    def upsert(self, df: DataFrame, delivery_name: str) -> None:
        """Upsert a delivery with one row per key, skipping it if its name is already committed."""
        if self.has(delivery_name):
            logger.info(
                "Skipped %s, which %s already holds", delivery_name, self._folder.path
            )
            return
        self._write(df, self._label(delivery_name))
        self._compact_if_due()

    @staticmethod
    def _label(delivery_name: str) -> str:
        return f"delivery-{delivery_name}"

    def _find(self, name: str) -> Version | None:
        delta = self._folder.find(self._label(name))
        snapshot = self._folder.find(_SNAPSHOT)
        return None if delta and snapshot and delta.number < snapshot.number else delta

    def _snapshot(self) -> Version | None:
        return max(
            filter(None, map(self._folder.find, (_SNAPSHOT, _COMPACTED))), default=None
        )

    def _overlay(
        self,
        base: DataFrame,
        deltas: list[Version],
        prune: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Merge the deltas with the snapshot, re-aggregating only the keys in the deltas."""
        if not deltas:
            return base
        updates = prune(self._scan_all(deltas))
        keys = updates.select(self.key)
        if self._combine:
            matched = base.join(keys, self.key, "left_semi")
            changed = self._one_per_key(
                updates.unionByName(matched, allowMissingColumns=True)
            )
        elif len(deltas) > 1:
            changed = self._one_per_key(updates)
        else:
            changed = updates.drop(_VERSION)
        return changed.unionByName(base.join(keys, self.key, "left_anti"))

    def _write(self, df: DataFrame, label: str) -> None:
        typed = df.select(self._schema.names).to(self._schema)
        # Compaction also range-partitions by key, so that each key is in exactly one file.
        sort_by = (
            typed.orderBy
            if label in (_COMPACTED, _MERGED)
            else typed.sortWithinPartitions
        )
        with self._folder.commit(label) as path:
            sort_by(*self.key).write.options(**SMALL_PAGE_OPTIONS).parquet(path)

    def _scan(self, version: Version | None) -> DataFrame:
        if version is None:
            return literal_frame(self._spark, [], self._schema)
        return read_table(self._spark, version.path, self._schema)

    def _scan_all(self, versions: list[Version]) -> DataFrame:
        versioned_dfs = (
            self._scan(v).withColumn(_VERSION, lit(v.number)) for v in versions
        )
        return reduce(DataFrame.union, versioned_dfs)

    def _deliveries(self) -> list[Version]:
        """Return the delta versions to merge with the snapshot, newest first."""
        deltas = []
        for version in self._folder.newest_first():
            if version.label not in (_SNAPSHOT, _COMPACTED):
                deltas.append(version)
            if version.label in (_SNAPSHOT, _COMPACTED, _MERGED):
                break
        return deltas

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in self._schema.names if name not in self.key]
        latest_aggs = [max_by(name, _VERSION).alias(name) for name in value_cols]
        return (
            df.groupBy(self.key)
            .agg(*(self._combine or latest_aggs))
            .select(self._schema.names)
        )

    def _compact_if_due(self) -> None:
        deltas = self._deliveries()
        if len(deltas) < self._compact_after:
            return
        snapshot = self._snapshot()
        delta_bytes = sum(
            filesystem.size(self._spark, version.path) for version in deltas
        )
        if snapshot and delta_bytes < _REWRITE_RATIO * filesystem.size(
            self._spark, snapshot.path
        ):
            self._write(self._one_per_key(self._scan_all(deltas)), _MERGED)
        else:
            self._write(self.read(), _COMPACTED)
