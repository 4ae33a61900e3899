"""A log-structured keyed table whose upsert cost is roughly proportional to the micro-batch size.

Each batch is written as a new *layer*, and layers are merged on read. To limit their number, a new layer is compacted
with preceding layers that aren't much larger. This leaves at most about log2(rows) layers and rewrites each row about
as many times. Files are immutable; a layer is superseded by a later one that covers its batch range.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimlens import storage
from claimlens.sources.formats import Dataset

_LAYER_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-rows-(\d+)")
_GROWTH_FACTOR = 2


class _Layer(NamedTuple):
    first: int
    last: int
    rows: int


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table stored as layers under ``root``.

    ``merge`` reduces rows to one per key, and must give the same result regardless of earlier partial merges. Files
    are sorted by ``clustered_by`` to enable data skipping for filters on those columns.
    """

    spark: SparkSession
    root: str
    dataset: Dataset
    merge: Callable[[DataFrame], DataFrame]
    clustered_by: tuple[str, ...] = ()

    def read(self, key_filter: str = "true") -> DataFrame:
        """Return the current row for each key matching ``key_filter``. The result is empty before the first batch."""
        return self.merge(
            self._stacked(self.dataset.empty(self.spark), self._current()).filter(
                key_filter
            )
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently: skip it if already committed, and rewrite it if only partially written."""
        active_layers, to_compact = self._current(), []
        if active_layers and active_layers[0].last >= batch_id:
            return
        with storage.temporary_table(self.dataset.conform(df), self.spark) as batch_df:
            layer = _Layer(batch_id, batch_id, batch_df.count())
            while (
                active_layers and active_layers[0].rows <= _GROWTH_FACTOR * layer.rows
            ):
                to_compact.append(active_layers.pop(0))
                layer = _Layer(
                    to_compact[-1].first, batch_id, layer.rows + to_compact[-1].rows
                )
            merged_df = self.merge(self._stacked(batch_df, to_compact))
            if self.clustered_by:
                merged_df = merged_df.repartitionByRange(
                    *self.clustered_by
                ).sortWithinPartitions(*self.clustered_by)
            self.dataset.write(merged_df, self._path(layer))

    def _current(self) -> list[_Layer]:
        """Return the committed layers that have not been superseded, newest first."""
        matches = filter(
            None,
            map(
                _LAYER_NAME_PATTERN.fullmatch, storage.list_names(self.spark, self.root)
            ),
        )
        active = []
        for layer in sorted(
            (_Layer(*map(int, match.groups())) for match in matches),
            key=lambda layer: -layer.last,
        ):
            if (
                not active or layer.last < active[-1].first
            ) and storage.is_write_committed(self.spark, self._path(layer)):
                active.append(layer)
        return active

    def _stacked(self, df: DataFrame, layers: list[_Layer]) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (self.dataset.read(self.spark, self._path(layer)) for layer in layers),
            df,
        )

    def _path(self, layer: _Layer) -> str:
        return f"{self.root}/batches-{layer.first}-{layer.last}-rows-{layer.rows}"
