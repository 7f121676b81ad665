"""Scalability tests for skew handling, scan pruning and shared checkpoint storage."""

import re
from contextlib import redirect_stdout
from io import StringIO
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id, when

from subtally.operators import marts
from subtally.operators.reports import first_vs_renewal_revenue
from subtally.operators.rows import assign_surrogate_keys
from subtally.operators.skew import join_dimension, with_range_bucket
from subtally.plans import customers, reports
from subtally.plans.tables import read
from subtally.session import materialise, new_scratch_path
from tests.support import assert_results_equal, collect_rows


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_partition_share(df: DataFrame, column: str) -> float:
    partition_stats = collect_rows(
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(column))
    )
    return max(size for _, size, _ in partition_stats) / sum(
        size for _, size, _ in partition_stats
    )


@pytest.fixture
def sixteen_tasks(configure, as_if_huge):
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.adaptive.enabled", "false")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_dimension_join_distributes_hot_and_null_keys(spark, sixteen_tasks, how):
    id_col = col("id")
    join_key = when(id_col % 3 == 0, 7).when(id_col % 3 == 1, id_col % 1100)
    fact_df = spark.range(60_000).withColumn("key", join_key)
    dimension_df = spark.range(1000).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )
    joined_df = join_dimension(fact_df, dimension_df, "key", spread_by="id", how=how)
    assert get_max_partition_share(joined_df, "value") < 0.15
    expected_df = fact_df.join(dimension_df, "key", how)
    assert_results_equal(
        *(df.groupBy("key", "value").sum("id") for df in (joined_df, expected_df))
    )


def test_revenue_aggregations_shuffle_payments_once_with_salting(spark, sixteen_tasks):
    payments_df = spark.range(60_000).selectExpr(
        "id AS payment_id",
        "if(id % 3 = 0, 0, 1 + id % 1000) AS subscription_id",
        "DATE '2025-01-30' + int(id / 30000) AS payment_date",
        "'success' AS status",
        "id % 2 AS net_amount",
    )
    subscriptions_df = spark.range(1001).selectExpr(
        "id AS subscription_id", "id AS user_id", "'Pro' AS plan_type"
    )
    users_df = subscriptions_df.selectExpr("user_id", "'KR' AS country")
    fact_dfs = (payments_df, subscriptions_df)
    cases = [
        (marts.daily_revenue(*fact_dfs).drop("date"), [("Pro", 1001, 15_000, 0.5)] * 2),
        (
            marts.country_revenue(*fact_dfs, users_df).drop("month"),
            [("KR", 30_000, 1001)],
        ),
        (
            first_vs_renewal_revenue(payments_df).drop("payment_type"),
            [(15_000, 30_000)] * 2,
        ),
    ]
    for result_df, expected_rows in cases:
        assert collect_rows(result_df) == expected_rows
        exchanges = re.findall(r"\) Exchange\n(.*)\n(.*)", get_query_plan(result_df))
        payment_shuffles = [
            keys
            for columns, keys in exchanges
            if "(subscription_id" in keys
            and "payment_date" in columns
            and "sum" not in columns
        ]
        assert len(payment_shuffles) == 1 and "_salt" in payment_shuffles[0]
        assert not any(
            "_salt" in keys and "sum" in columns for columns, keys in exchanges
        )


def test_revenue_marts_share_one_payments_shuffle(spark, awkward, sixteen_tasks):
    input_dfs = read(spark, awkward, "fact_payments", "fact_subscriptions", "dim_users")
    revenue_df = marts.revenue_figures(*input_dfs)
    assert (
        len(re.findall("ReadSchema: .*payment_date", get_query_plan(revenue_df))) == 1
    )
    daily_df, by_country_df = marts.build_revenue_marts(revenue_df)
    assert_results_equal(daily_df, marts.daily_revenue(*input_dfs[:2]))
    assert_results_equal(by_country_df, marts.country_revenue(*input_dfs))


def test_range_buckets_split_dense_key_range_and_preserve_order(spark, sixteen_tasks):
    id_col = col("id")
    df = spark.range(30_000).select(
        when(id_col % 3 == 0, id_col).otherwise(id_col * 10**9)
    )
    by_bucket = with_range_bucket(df.toDF("id"), id_col).groupBy("stretch")
    bucket_stats = sorted(
        collect_rows(by_bucket.agg(count("*"), F.min("id"), F.max("id")))
    )
    assert max(size for _, size, _, _ in bucket_stats) < 1500
    assert all(
        bucket[3] < next_bucket[2]
        for bucket, next_bucket in zip(bucket_stats, bucket_stats[1:])
    )


def test_surrogate_key_assignment_is_distributed_across_partitions(
    spark, sixteen_tasks
):
    df = assign_surrogate_keys(
        spark.range(50_000), "key", spark.range(10).toDF("key"), unique_by="id"
    )
    assert get_max_partition_share(df, "key") < 0.15
    assert collect_rows(df.agg(count_distinct("key"), F.min("key"))) == [(50_000, 10)]


def test_report_uses_predicate_pushdown_and_column_pruning(spark, small):
    plan = get_query_plan(reports.recent_daily_revenue(spark, small))
    assert "EqualTo(status,success)" in plan
    assert "GreaterThanOrEqual(payment_date,2025-06-13)" in plan
    assert "created_at" not in plan and "payment_id" not in plan


def test_top_users_applies_partial_limit_before_shuffle(spark, small):
    assert ", 10, Partial" in get_query_plan(
        customers.top_users_by_country(spark, small)
    )


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialise(spark.range(3, numPartitions=1), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(file).path.startswith(urlparse(checkpoint_dir).path)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")
