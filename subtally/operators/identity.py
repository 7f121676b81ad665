"""Identity resolution: group accounts that are linked by shared email addresses."""

import string
from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from subtally.operators.skew import join_dimension
from subtally.session import materialise

# Maximum number of Arrow batches of edges a task processes at once, to bound its memory usage.
BATCHES_PER_SOLVE = 200


def address(email: str) -> Column:
    """Normalise an email for matching by trimming spaces and lowercasing ASCII letters."""
    trimmed = trim(email)
    lowered = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    # translate() is slow, so skip it in the common case of no uppercase letters.
    return when(col(email).rlike("[A-Z]"), lowered).otherwise(trimmed)


def group_linked_accounts(emails: DataFrame) -> DataFrame:
    """Group users linked transitively by shared addresses, given ``user_id`` and ``email`` pairs.

    ``group_id`` is the group's smallest user id. Each user of an address is linked only to its
    smallest user id, so the edge count for a widely shared address is linear, not quadratic.
    """
    user_emails = emails.filter(col("email").contains("@"))
    user_emails = materialise(
        user_emails.select("user_id", address("email").alias("address")).distinct(),
        "held",
    )
    shared_addresses = (
        user_emails.groupBy("address")
        .agg(F.min("user_id").alias("first"), F.max("user_id").alias("last"))
        .filter(col("first") < col("last"))
    )
    shared_addresses = materialise(
        shared_addresses.select("address", "first"), "shared-addresses"
    )
    links = join_dimension(
        user_emails, shared_addresses, "address", spread_by="user_id"
    )
    members = find_connected_components(links.select("first", "user_id")).toDF(
        "user_id", "label"
    )

    groups = members.groupBy("label").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    user_groups = join_dimension(members, groups, "label", spread_by="user_id")
    return (
        emails.select("user_id")
        .distinct()
        .join(user_groups, "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def find_connected_components(links: DataFrame, in_jvm: bool = False) -> DataFrame:
    """Return each linked ``node`` with a ``label`` that identifies its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration labels every node
    with the lowest-hash node that any single task can connect it to, then relabels the edges, until
    no edges remain. The graph shrinks by a constant factor per iteration, regardless of its
    diameter. With ``in_jvm``, only direct neighbours are considered, which takes more iterations
    but needs no Python workers.
    """
    label_nodes = _label_by_min_neighbour if in_jvm else _label_by_local_component
    links = materialise(_normalize_edges(links.toDF("a", "b")), "links")
    label_mappings = []
    for seed in count():
        label_mappings.append(materialise(label_nodes(links, seed), "renaming"))
        relabelled = _relabel_nodes(
            _relabel_nodes(links, "a", label_mappings[-1]), "b", label_mappings[-1]
        )
        links = materialise(_normalize_edges(relabelled), "links")
        if links.isEmpty():
            break
    labels = reduce(
        lambda acc, mapping: _relabel_nodes(acc, "label", mapping), label_mappings
    )
    return materialise(labels, "labels") if len(label_mappings) > 1 else labels


def _normalize_edges(links: DataFrame) -> DataFrame:
    ordered = links.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _label_by_min_neighbour(links: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("label"))
        for endpoint in "ab"
    ]
    return (
        links.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("lot"),
        )
        .groupBy("node")
        .agg(F.min("lot")["label"].alias("label"))
    )


def _label_by_local_component(links: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column).alias(f"lot_{column}")

    return (
        links.select("a", "b", hash_node("a"), hash_node("b"))
        .mapInArrow(_find_local_components, "node bigint, label bigint")
        .groupBy("node")
        .agg(min_by("label", hash_node("label")).alias("label"))
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the connected components within each chunk of a partition's edges."""
    while chunk := list(islice(batches, BATCHES_PER_SOLVE)):
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        hashes = np.concatenate([hash_a, hash_b])
        _, first_indices, endpoints = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        endpoints = endpoints.reshape(2, -1)
        # Union-find on nodes indexed in hash order: merge into the lower root, then compress paths.
        parent = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
        yield pa.record_batch([nodes, nodes[parent]], names=["node", "label"])


def _relabel_nodes(
    pairs: DataFrame, column: str, label_mapping: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` of a two-column DataFrame with their labels, where mapped."""
    (other_column,) = set(pairs.columns) - {column}
    joined = join_dimension(
        pairs,
        label_mapping.toDF(column, "new"),
        column,
        spread_by=other_column,
        how="left",
    )
    return joined.withColumn(column, coalesce("new", column)).select(*pairs.columns)
