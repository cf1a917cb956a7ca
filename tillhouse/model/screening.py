"""Validation and deduplication for keyed tables. Parquet enforces no constraints, so rows are checked before writes."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tillhouse.operators.dedupe import (
    Preference,
    find_duplicate_keys,
    first_per_key,
    flag_first_per_key,
)
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Screened:
    """Validated rows and the deduplication rules of their target table.

    offered:         the original input rows, whose columns are preserved in quarantine
    rows:            the input rows plus derived columns and a rejection `reason` (null for valid rows)
    key, preference: the deduplication key and sort order; the first valid row per key is kept
    columns:         the target table's columns
    repeat_reason:   the rejection reason that `settled` assigns to duplicates
    """

    offered: DataFrame
    rows: DataFrame
    key: str
    preference: Preference
    columns: Sequence[str | Column]
    repeat_reason: str = "repeated_id"

    def valid(self) -> DataFrame:
        """Return valid rows in the target schema. Keys may be duplicated unless `settled` was applied first."""
        return self.rows.filter(isnull("reason")).select(*self.columns)

    def refused(self) -> DataFrame:
        """Return rejected rows with their input columns and rejection reason."""
        return self.rows.filter(isnotnull("reason")).select(
            *self.offered.columns, "reason"
        )

    def settled(self, taken: DataFrame | None = None) -> "Screened":
        """Mark duplicates as rejected: all but the first valid row per key, or all if the key exists in `taken`."""
        candidates = self.rows.withColumn("_offered", lit(True))
        if taken is not None:
            candidates = candidates.unionByName(
                taken.withColumn("_offered", lit(False)), allowMissingColumns=True
            )
        flagged = flag_first_per_key(
            candidates.withColumn("_kept", isnull("reason")),
            [self.key],
            ["_offered", *self.preference],
            "_kept",
            keys_from=self.offered.filter(isnotnull(self.key)),
        )
        reason = coalesce("reason", when(~col("_kept"), self.repeat_reason))
        return replace(
            self,
            rows=flagged.filter("_offered")
            .withColumn("reason", reason)
            .drop("_offered", "_kept"),
        )

    def settled_in_place(self, taken: DataFrame | None = None) -> "Screened":
        """Like `settled`, but for large inputs with few duplicates: rows with unique keys are not shuffled."""
        if (
            duplicate_keys := find_duplicate_keys(self.offered, self.key, taken)
        ) is None:
            return self.settled(taken)
        unique, duplicates = self._split(duplicate_keys)
        duplicates = duplicates.settled(
            None if taken is None else taken.join(duplicate_keys, self.key, "left_semi")
        )
        return replace(self, rows=unique.rows.unionByName(duplicates.rows))

    def accepted(self) -> DataFrame:
        """Return valid, deduplicated rows. A cheaper `settled().valid()` for when duplicates need not be tracked."""
        return first_per_key(
            self.rows.filter(isnull("reason")), [self.key], self.preference
        ).select(*self.columns)

    def accepted_in_place(self) -> DataFrame:
        """Like `accepted`, but cheap to reread: shuffle only duplicate keys, or fall back to materializing all rows."""
        if (duplicate_keys := find_duplicate_keys(self.offered, self.key)) is None:
            return materialize(self.accepted())
        unique, duplicates = self._split(duplicate_keys)
        return unique.valid().union(materialize(duplicates.accepted()))

    def _split(self, keys: DataFrame) -> list["Screened"]:
        """Split rows into [unmatched, matched] by `keys`. Null keys, which are always invalid, count as unmatched."""
        return [
            replace(self, rows=self.rows.join(keys, self.key, how))
            for how in ("left_anti", "left_semi")
        ]


def any_null(*columns: str) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return reduce(operator.or_, map(isnull, columns))
