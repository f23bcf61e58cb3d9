"""Stored tables with one current row per key, to which batches write only their own rows.

A table is a complete ``version=<id>`` and the ``changes=<id>`` of later
batches. Readers take the last row per key over both, in the order given by
the rows' own stamp, so a batch that is applied twice changes nothing. Parts
are written in the order of their keys, so that a lookup of some keys skips
the files and row groups that hold none of them.
:meth:`KeyedTable.compact` writes a new complete version now and then, to keep
reads short. One job at a time may write to a table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tillroll.operators.current import latest_per_key
from tillroll.sources.feeds import ARRIVAL_ORDER
from tillroll.sources.tables import committed_folders, new_version_id


#: A lookup asks the Parquet files for this many ranges of keys at most.
RANGES = 64


def key_ranges(keys: DataFrame, column: str) -> Column:
    """A condition on ``column`` that holds for all its values in ``keys``, as ranges that a Parquet scan can use.

    Values are counted in cells of equal width, and the widest gaps between filled cells part the ranges.
    """
    low, high = keys.agg(F.min(column), F.max(column)).first()
    if low is None:
        return F.lit(False)
    width = (high - low) // (16 * RANGES) + 1
    cells = sorted(r[0] for r in keys.where(F.col(column).isNotNull()).select(
        F.floor((F.col(column) - low) / width).cast("bigint")).distinct().collect())  # 16 * RANGES + 1 at most
    gaps = sorted(range(1, len(cells)), key=lambda i: cells[i - 1] - cells[i])[:RANGES - 1]
    edges = [0, *sorted(gaps), len(cells)]
    return reduce(Column.__or__, (F.col(column).between(low + cells[a] * width, min(high, low + (cells[b - 1] + 1) * width - 1))
                                  for a, b in zip(edges, edges[1:])))


@dataclass(frozen=True)
class KeyedTable:
    """The table in ``folder``. Without ``keys`` it keeps every row it is given."""

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str] = ARRIVAL_ORDER

    def parts(self, before: str | None = None) -> list[tuple[str, str]]:
        """(id, path) of the newest version and of the changes since, up to the id ``before``."""
        found = []
        for name in committed_folders(self.spark, self.folder):
            kind, part_id = re.match(r"(version|changes)=([^-]+)", name).groups()
            if before is None or part_id < before:
                found.append((part_id, kind, f"{self.folder}/{name}"))
        base = max((part for part in found if part[1] == "version"), default=None)
        changes = [part for part in found if part[1] == "changes" and (base is None or part[0] > base[0])]
        return [(part_id, path) for part_id, _, path in [*([base] if base else []), *sorted(changes)]]

    def _scan(self, parts: list[tuple[str, str]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[path for _, path in parts])

    def _latest(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return rows
        return latest_per_key(rows, self.keys, [c for c in rows.columns if c not in self.keys], self.order)

    def read(self) -> DataFrame:
        """The current rows. A table without changes since its last version is read as it lies."""
        parts = self.parts()
        return self._scan(parts) if len(parts) < 2 else self._latest(self._scan(parts))

    def part(self, part_id: str) -> DataFrame | None:
        """The rows that were written as ``part_id``; None before that."""
        own = [part for part in self.parts() if part[0] == part_id]
        return self._scan(own) if own else None

    def rows_of(self, keys: DataFrame, before: str | None = None) -> DataFrame:
        """The current rows of some keys, as they were before the part ``before``."""
        parts = self.parts(before)
        rows = self._scan(parts)
        if not parts:
            return rows
        if isinstance(rows.schema[self.keys[0]].dataType, IntegralType):
            rows = rows.where(key_ranges(keys, self.keys[0]))
        return self._latest(rows.join(keys, list(self.keys), "left_semi"))

    def apply(self, batch: DataFrame, part_id: str | None = None) -> int:
        """Insert or update the rows of a batch; return how many it wrote."""
        parts = self.parts()
        kind = "changes" if len(parts) > 1 or not self._scan(parts).isEmpty() else "version"
        rows = batch.to(StructType.fromDDL(self.schema))
        return self._scan([("", self._write(rows, kind, part_id))]).count()

    def compact(self) -> None:
        """Write the current rows as a new complete version. Earlier parts are kept."""
        parts = self.parts()
        if len(parts) > 1:
            self._write(self._scan(parts), "version", parts[-1][0])

    def _write(self, rows: DataFrame, kind: str, part_id: str | None) -> str:
        name = f"{part_id}-{uuid.uuid4().hex[:8]}" if part_id else new_version_id()
        if self.keys:
            # Ranges keep the rows of a key together, so the last one is found without another shuffle.
            rows = self._latest(rows.repartitionByRange(*self.keys)).sortWithinPartitions(*self.keys)
        rows.write.mode("errorifexists").parquet(f"{self.folder}/{kind}={name}")
        return f"{self.folder}/{kind}={name}"
