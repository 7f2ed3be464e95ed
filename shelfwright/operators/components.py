"""Connected components of a graph given as a DataFrame of edges."""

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
    struct,
    xxhash64,
)

from shelfwright.operators.grouping import join_lookup
from shelfwright.workspace import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked `node` in edges (a, b) with its `component`, identified by one of the component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the
    lowest hash until no edges remain. Each iteration shrinks any graph, including long chains, by a constant factor.
    The first iteration merges into the `a` endpoints instead, so a star whose hub is `a` contracts in one step.
    """
    edges = scratch_table(edges.filter("a != b").select("a", "b"))
    mappings = [_build_merge_mapping(edges, _hash_rank("a", seed=0))]
    while not (edges := _contract_edges(edges, mappings[-1])).isEmpty():
        mappings.append(
            _build_merge_mapping(
                edges,
                least(_hash_rank("a", len(mappings)), _hash_rank("b", len(mappings))),
            )
        )
    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping,
            components.withColumnRenamed("node", "merged_into"),
            ["merged_into"],
            "left",
        )
        components = joined.select(
            "node", coalesce("component", "merged_into").alias("component")
        )
    return components


def _hash_rank(endpoint: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("name")
    )


def _build_merge_mapping(edges: DataFrame, candidate: Column) -> DataFrame:
    node_candidates = edges.select(
        explode(array("a", "b")).alias("node"), candidate.alias("offered")
    )
    return scratch_table(
        node_candidates.groupBy("node").agg(
            F.min("offered")["name"].alias("merged_into")
        )
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = join_lookup(
            edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("merged_into", endpoint)
    undirected = edges.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return scratch_table(undirected.distinct())
