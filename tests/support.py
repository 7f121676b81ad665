"""Helpers to build small input tables and compare results. All users and emails are synthetic."""

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from subtally.sources.schemas import SCHEMAS, get_primary_key

# Run date assumed by the sample tables and the SQL definitions.
RUN_DAY = date(2025, 6, 20)

# Default values for columns a test does not set. Columns without a default are null.
DEFAULTS = {
    "email": "someone@example.com",
    "signup_date": "2025-01-01",
    "plan_type": "Basic",
    "start_date": "2025-01-01",
    "amount": 100,
    "payment_date": "2025-01-01",
    "charge_date": "2025-06-20",
    "outcome": "success",
    "occurred_at": "2025-06-20 12:00",
    "requested_at": "2025-06-20 12:00",
    "submitted_at": "2025-06-20 12:00",
    "extracted_at": "2025-06-20 02:00",
    "exported_at": "2025-06-20 02:00",
}
DEFAULT_STATUS = {"subscriptions": "active", "payments": "success"}


def make_row_factory(table: str):
    def make_row(key, **overrides) -> dict:
        assert overrides.keys() <= set(SCHEMAS[table].names)
        return {
            **DEFAULTS,
            "status": DEFAULT_STATUS.get(table),
            get_primary_key(table): key,
            **overrides,
        }

    return make_row


make_user = make_row_factory("users")
make_subscription = make_row_factory("subscriptions")
make_payment = make_row_factory("payments")
price = make_row_factory("plan_prices")
period = make_row_factory("plan_price_history")
make_charge_result = make_row_factory("charge_results")
make_cancellation = make_row_factory("cancellations")
make_signup = make_row_factory("signups")
make_user_extract = make_row_factory("user_extracts")
line = make_row_factory("payment_exports")


def write_file(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet using the table's schema. Dates and timestamps may be ISO strings."""
    schema = to_arrow_schema(SCHEMAS[table])
    parsers = {
        pa.date32(): date.fromisoformat,
        pa.timestamp("us"): datetime.fromisoformat,
    }

    def parse_field(row: Mapping, field: pa.Field):
        value = row.get(field.name)
        return parsers.get(field.type, str)(value) if isinstance(value, str) else value

    typed_rows = [
        {field.name: parse_field(row, field) for field in schema} for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_tables(
    output_dir: Path, rows_by_table: Mapping[str, Iterable[Mapping]]
) -> str:
    for table in SCHEMAS:
        write_file(output_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(output_dir)


def read_tables(source_dir: str, *table_names: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""

    def sort_key(value) -> tuple:
        return (
            value is not None,
            float(f"{value:.6g}") if isinstance(value, float) else value,
        )

    return sorted(
        collect_rows(result, *columns), key=lambda row: tuple(map(sort_key, row))
    )


def run_duckdb_sql(query: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_results_equal(result: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual_table, expected_table = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (result, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types, (
        actual_table.schema,
        expected_table.schema,
    )
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        sorted_rows(actual_table), sorted_rows(expected_table)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
