"""Writable copies of the operational tables, used by the billing jobs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from subtally.operators.quality import assert_no_violations
from subtally.operators.rows import filter_by_batch_keys
from subtally.operators.skew import repartition_by_row_count
from subtally.session import cached, fits_broadcast
from subtally.sources import Parts, Source, Transaction
from subtally.sources.parts import (
    id_range_partition,
    id_ranges_of,
    get_partitions_for_copy,
)
from subtally.sources.schemas import SCHEMAS, get_primary_key

# Two rows with the same id represent the same entity if these columns also match.
NATURAL_KEYS = {
    "users": ("email", "signup_date"),
    "subscriptions": ("user_id", "plan_type", "start_date"),
    "payments": ("subscription_id", "payment_date"),
}


class OperationalTables:
    """A transaction's view of ``tables``, any of users, subscriptions and payments.

    The source is read-only, so a table is copied on its first write. Each later job first syncs
    new and changed source rows, preserving locally inserted or updated rows, whose ids are tracked
    in ``own_<table>``. A write rewrites only the affected id-range partitions. Its input rows are
    read several times, so they should be materialised.
    """

    def __init__(self, txn: Transaction, source: Source, *tables: str):
        self.changes = txn
        self.source = source
        self._originals = {name: source.whole_table(name) for name in tables}
        txn.side_by_side(
            *(partial(self._catch_up, name) for name in tables if name in txn)
        )

    def table(self, name: str, partitions: Parts | None = None) -> DataFrame:
        """Return a table's current rows, optionally limited to the given id-range partitions."""
        if name in self.changes:
            return self.changes.table(name, partitions)
        return (
            self._originals[name].filter(partitions.holds_row())
            if partitions
            else self._originals[name]
        )

    def adopt(self, name: str, except_for: Parts | None = None) -> None:
        """Copy a table from the source if it has not been copied yet."""
        if name not in self.changes:
            df = self.table(name)
            df = df.filter(~except_for.holds_row()) if except_for else df
            self.changes.append(
                name,
                df,
                get_partitions_for_copy(df, id_range_partition(get_primary_key(name))),
            )

    def insert(self, name: str, df: DataFrame) -> None:
        """Insert rows with locally generated ids."""
        self.adopt(name)
        self.changes.side_by_side(
            lambda: self.changes.append(
                name, df, id_ranges_of(df, get_primary_key(name))
            ),
            lambda: self._note_as_own(name, df, handed_out=True),
        )

    def upsert(self, name: str, df: DataFrame) -> None:
        """Replace rows with matching primary keys and insert the rest."""
        self.changes.side_by_side(
            lambda: self._merge(name, df),
            lambda: self._note_as_own(name, df, handed_out=False),
        )

    def _merge(self, name: str, df: DataFrame) -> None:
        partitions = id_ranges_of(df, get_primary_key(name))
        unchanged = self.table(name, partitions).join(
            df, get_primary_key(name), "left_anti"
        )
        self.adopt(name, except_for=partitions)
        self.changes.replace_parts(
            name, unchanged.unionByName(df, allowMissingColumns=True), partitions
        )

    def _note_as_own(self, name: str, df: DataFrame, handed_out: bool) -> None:
        natural_key = when(lit(handed_out), struct(*NATURAL_KEYS[name])).alias(
            "handed_out_to"
        )
        self.changes.append(
            f"own_{name}", df.select(get_primary_key(name), natural_key)
        )

    def _catch_up(self, name: str) -> None:
        key = get_primary_key(name)
        source_df = self._originals[name]
        if f"own_{name}" in self.changes:
            local_keys = self.changes.table(f"own_{name}")
            collisions = filter_by_batch_keys(source_df, local_keys.dropna(), key).join(
                local_keys, key
            )
            collisions = collisions.filter(
                col("handed_out_to") != struct(*NATURAL_KEYS[name])
            )
            assert_no_violations(
                collisions.select(key),
                f"the source has other {name} under ids of the books",
            )
            source_df = source_df.join(local_keys, key, "left_anti")
        row_struct = struct(*SCHEMAS[name].names).alias("_content")
        existing = self.changes.table(name).select(key, row_struct)
        if not fits_broadcast(existing):
            row_count = max(existing.count(), self._originals[name].count())
            existing = repartition_by_row_count(existing, row_count, *existing.columns)
        upserts = (
            source_df.select("*", row_struct)
            .join(existing, existing.columns, "left_anti")
            .drop("_content")
        )
        with cached(upserts):
            self._merge(name, upserts)
