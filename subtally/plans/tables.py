"""Table lookup by name: read from the warehouse if stored there, otherwise derived on the fly."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.days import today
from subtally.operators import marts, star
from subtally.sources import Location, StoredSource, open_source

TableDefinition = Callable[["Tables"], DataFrame]

FACTS: dict[str, TableDefinition] = {
    "fact_subscriptions": lambda t: star.fact_subscriptions(
        t["subscriptions"], t.run_day
    ),
    "fact_payments": lambda t: star.fact_payments(t["payments"]),
}

MARTS: dict[str, TableDefinition] = {
    "mart_mrr_daily": lambda t: marts.daily_revenue(
        t["fact_payments"], t["fact_subscriptions"]
    ),
    "mart_churn_monthly": lambda t: marts.build_monthly_churn_mart(
        t["fact_subscriptions"]
    ),
    "mart_revenue_by_country": lambda t: marts.country_revenue(
        t["fact_payments"], t["fact_subscriptions"], t["dim_users"]
    ),
    "mart_user_cohort": lambda t: marts.build_user_cohorts_mart(
        t["dim_users"], t.run_day
    ),
}

# The operational table already has one row per user, so using it as the dimension avoids a shuffle.
DERIVED_TABLES: dict[str, TableDefinition] = {
    "dim_users": lambda t: t["users"],
    **FACTS,
    **MARTS,
}


class Tables:
    """Resolves a source's input tables, facts and marts by name."""

    def __init__(
        self, spark: SparkSession, source: Location, run_day: date | None = None
    ):
        self.source = open_source(spark, source)
        self.run_day = run_day or today()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in DERIVED_TABLES:
            return self.source.table(name)
        return (
            self.source.whole_table(name)
            if self.is_stored(name)
            else DERIVED_TABLES[name](self)
        )

    def is_stored(self, name: str) -> bool:
        """Return whether the source is a warehouse that contains this table."""
        return isinstance(self.source, StoredSource) and name in self.source


def read(
    spark: SparkSession, source: Location, *names: str, run_day: date | None = None
) -> list[DataFrame]:
    """Read the named tables from the same snapshot of the source."""
    tables = Tables(spark, source, run_day)
    return [tables[name] for name in names]
