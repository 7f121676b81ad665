"""Serving layer that exposes published tables by name to dashboards and SQL clients."""

from pyspark.sql import SparkSession

from subtally.plans.tables import FACTS, MARTS
from subtally.sources import Snapshot
from subtally.sources.database import replace_tables

SERVED_TABLES = ("dim_users", "dim_plans", *FACTS, *MARTS)

# The only view in a catalog database that references files. All others are projections of it.
STATE_VIEW = "published_state"


def serve_snapshot(snapshot: Snapshot, database: str | None = None) -> None:
    """Expose the dimensions, facts and marts as temp views, and in ``database`` if given.

    For a JDBC URL, the marts are copied in one transaction. For a Spark catalog database, the
    tables are exposed as views that a single statement switches atomically.
    """
    spark = snapshot.warehouse.spark
    names = [name for name in SERVED_TABLES if name in snapshot]
    for name in names:
        snapshot.table(name).createOrReplaceTempView(name)
    if database and database.startswith("jdbc:"):
        replace_tables(spark, database, {name: snapshot.table(name) for name in MARTS})
    elif database:
        _switch_views(
            spark, database, {name: _build_scan_sql(snapshot, name) for name in names}
        )


def _switch_views(spark: SparkSession, database: str, scans: dict[str, str]) -> None:
    """Point the views at ``scans`` through a state view with one struct column per table.

    When one table is queried, Spark prunes the others and pushes filters down to the file scan.
    """

    def build_union_branch(table: str) -> str:
        columns = ", ".join(
            f"{'struct(*)' if name == table else 'NULL'} AS {name}" for name in scans
        )
        return f"SELECT '{table}' AS table_name, {columns} FROM {scans[table]}"

    state_view = f"{database}.{STATE_VIEW}"
    # ALTER is a single catalog operation, whereas CREATE OR REPLACE drops the view first.
    command = "ALTER" if spark.catalog.tableExists(state_view) else "CREATE"
    spark.sql(
        f"{command} VIEW {state_view} AS {' UNION ALL '.join(map(build_union_branch, scans))}"
    )
    for name in scans:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            query = f"SELECT {name}.* FROM {state_view} WHERE table_name = '{name}'"
            spark.sql(f"CREATE VIEW {database}.{name} WITH SCHEMA EVOLUTION AS {query}")


def _build_scan_sql(snapshot: Snapshot, name: str) -> str:
    if folders := snapshot.folders(name):
        return f"parquet.`{snapshot.warehouse.root}/{{{','.join(folders)}}}`"
    null_columns = (
        f"CAST(NULL AS {dtype}) AS `{column}`"
        for column, dtype in snapshot.table(name).dtypes
    )
    return f"(SELECT {', '.join(null_columns)} LIMIT 0)"
