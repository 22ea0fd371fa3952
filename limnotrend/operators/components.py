"""Connected components over an edge list of IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnotrend.cluster import materialise
from limnotrend.operators.joins import skew_lookup_join, with_group_aggregates


def build_edges_by_key(
    df: DataFrame, vertex_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build an edge from each vertex to the smallest vertex with the same non-null ``keys``."""
    vertices = df.select(vertex_col, *keys).dropna()
    return with_group_aggregates(
        vertices, keys, F.min(vertex_col).alias("_smallest")
    ).select(vertex_col, "_smallest")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex (``member``) of a two-column edge list with its component's minimum ID and size.

    A vertex with only a self-loop is a singleton component. Alternates large-star and small-star
    steps (Kiveris et al. 2014) until every component is a star. The edge count never grows, and
    even a long chain converges in a logarithmic number of iterations.
    """
    ordered = (
        edges.toDF("a", "b")
        .dropna()
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = materialise(ordered.distinct(), "links")
    stars = edges.filter("low < high")
    while not _is_star_forest(stars):
        stars = materialise(_small_star(_large_star(stars)), "links")
    endpoints = edges.select(
        F.explode(F.array("high", "low")).alias("member")
    ).withColumn("low", F.col("member"))
    vertices = (
        endpoints.union(stars.select("high", "low"))
        .groupBy("member")
        .agg(F.min("low").alias("group_id"))
    )
    return with_group_aggregates(
        vertices, ["group_id"], F.count("*").alias("group_size")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "member")
    )
    violates_star = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("member")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that vertex's smallest neighbour, if smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return skew_lookup_join(edges, min_neighbours, {"low": "high"}).selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each vertex's smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(
        edges, ["high"], F.min("low").alias("smallest")
    )
    return edges_with_min.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
