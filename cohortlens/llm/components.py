"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.frames import prepare_for_skew_join
from cohortlens.storage import materialize


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least`` to each edge: the minimum of the given endpoint's smaller neighbours.

    Map-side aggregation reduces the edges of high-degree nodes before the shuffle.
    """
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("least")
    )
    return edges.join(prepare_for_skew_join(min_neighbours), endpoint_col, "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        _with_min_neighbour(edges, "high")
        .select(high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    nodes = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("edges")
    )
    return nodes.filter("hangs AND edges > 1").count() == 0


def connected_components(pairs: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Return ``(node, root)`` for edges ``(a, b)``. The root is a component's smallest node and has no row itself.

    The number of iterations grows logarithmically with component size. Each iteration is materialized under
    ``checkpoint_dir``, and no component is ever collected in one place.
    """
    ordered = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(ordered.filter("high <> low"), checkpoint_dir)
    while not _is_star_forest(edges):
        edges = materialize(_large_star(_small_star(edges)).distinct(), checkpoint_dir)
    return edges.toDF("node", "root")


def with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``, defaulting to the node itself."""
    return nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
