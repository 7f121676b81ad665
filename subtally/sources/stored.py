"""Input tables that an upstream job committed to a warehouse."""

from pyspark.sql import DataFrame

from subtally.sources.schemas import SCHEMAS
from subtally.sources.warehouse import Snapshot

# Maps each input table to the warehouse table that the nightly run writes it to.
NIGHTLY_TABLE_NAMES = {
    "users": "raw_users",
    "subscriptions": "raw_subscriptions",
    "payments": "raw_payments",
    "plan_prices": "dim_plans",
}


class StoredSource:
    """A source backed by a warehouse snapshot.

    An input table may exist both as the nightly run's raw copy, which feeds the facts and marts,
    and as the billing jobs' ledger table. The raw copy takes precedence unless ``books`` is set,
    in which case the ledger table does.
    """

    def __init__(self, snapshot: Snapshot, books: bool = False):
        self.snapshot = snapshot
        self.books = books

    def __contains__(self, name: str) -> bool:
        return self._stored_name(name) in self.snapshot

    def table(self, name: str) -> DataFrame:
        """Read only the columns in the table's declared schema."""
        return self.whole_table(name).select(*SCHEMAS[name].names)

    def whole_table(self, name: str) -> DataFrame:
        """Read all columns of a table."""
        return self.snapshot.table(self._stored_name(name))

    def _stored_name(self, name: str) -> str:
        nightly_name = NIGHTLY_TABLE_NAMES.get(name, name)
        preferred, fallback = (
            (name, nightly_name) if self.books else (nightly_name, name)
        )
        return preferred if preferred in self.snapshot else fallback
