"""Test JDBC reads and writes against an embedded Derby database, so no server is required."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit, spark_partition_id
from subtally.sources import DatabaseSource, FileSource
from subtally.sources.database import replace_tables
from tests.support import make_payment, collect_rows, sorted_rows


@pytest.fixture(autouse=True)
def log_to_temporary_folder(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )


@pytest.fixture
def database(spark):
    def create_database(source_dir: str, *table_names: str) -> DatabaseSource:
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        for name in table_names:
            df = FileSource(spark, source_dir).table(name)
            df.toDF(*map(str.upper, df.columns)).write.jdbc(f"{url};create=true", name)
        return DatabaseSource(spark, url, connections=4)

    return create_database


@pytest.mark.parametrize(
    "ids",
    [
        range(1, 401),
        [-(2**63), *range(-199, 199), 2**63 - 1],
        [7, *range(2**62, 2**62 + 399)],
    ],
    ids=["even", "outliers", "far_cluster"],
)
def test_jdbc_partitions_are_balanced_regardless_of_key_skew(database, tables, ids):
    payments = database(tables(payments=map(make_payment, ids)), "payments").table(
        "payments"
    )
    partition_sizes = [
        size for _, size in collect_rows(payments.groupBy(spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) <= 125
    assert sorted_rows(payments, "payment_id") == [(payment_id,) for payment_id in ids]


@pytest.mark.parametrize("ids", [[], [5]])
def test_reads_empty_and_single_row_tables(database, tables, ids):
    payments = database(tables(payments=map(make_payment, ids)), "payments").table(
        "payments"
    )
    assert payments.count() == len(ids)


def test_replace_tables_is_atomic(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for size in (1, 2):
        replace_tables(spark, url, {"a": spark.range(size), "b": spark.range(size)})
    with pytest.raises(Py4JJavaError):
        replace_tables(
            spark, url, {"a": spark.range(3), "b": spark.range(3).select("*", lit(0))}
        )
    assert [spark.read.jdbc(url, name).count() for name in "ab"] == [2, 2]
