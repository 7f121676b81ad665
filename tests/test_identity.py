from random import Random

import pyarrow as pa
import pytest

from subtally.operators import identity
from subtally.plans import customers
from tests.support import make_user_extract, collect_rows, sorted_rows, make_user


def test_email_matching_ignores_surrounding_spaces_and_ascii_case(spark, tables):
    emails = ["a@example.com", " A@Example.com ", "\ta@example.com", "é@example.com"]
    emails += ["É@example.com", "nobody", "nobody"]
    source = tables(
        users=[make_user(user_id, email=email) for user_id, email in enumerate(emails)],
        user_extracts=[make_user_extract(1, user_id=9, email="é@EXAMPLE.com")],
    )
    groups = [
        group for _, group, _ in sorted_rows(customers.linked_accounts(spark, source))
    ]
    assert groups == [0, 0, 2, 3, 4, 5, 6, 3]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_finds_components_spanning_multiple_tasks(
    spark, configure, monkeypatch, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    monkeypatch.setattr(identity, "BATCHES_PER_SOLVE", 1)
    chain = range(3000)
    star = range(5000, 7000)
    pairs = range(9000, 9100, 2)
    edges = [(node, node + 1) for node in [*chain[:-1], *pairs]]
    edges += [(node, star[-1]) for node in star]
    Random(0).shuffle(edges)

    components = {}
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), names=["a", "b"])
    )
    for node, label in collect_rows(identity.find_connected_components(edges_df)):
        components.setdefault(label, []).append(node)
    expected = [list(chain), list(star), *([node, node + 1] for node in pairs)]
    assert sorted(map(sorted, components.values())) == expected


def test_jvm_mode_finds_one_component_per_chain(spark):
    edges_df = spark.range(100).filter("id != 70").selectExpr("id", "id + 1")
    component_sizes_df = (
        identity.find_connected_components(edges_df, in_jvm=True)
        .groupBy("label")
        .count()
    )
    assert sorted_rows(component_sizes_df, "count") == [(30,), (71,)]
