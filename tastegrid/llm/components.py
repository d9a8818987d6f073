"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step consists of a per-node minimum, partially aggregated before the shuffle, and a join. No task collects a node's
neighbours or an entire component, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tastegrid.sources.workspace import Sized, materialize, materialize_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to ``root``, its component's smallest node. Roots are omitted."""
    valid_edges = edges.toDF("one", "other").filter("one != other")
    current_edges = materialize_and_measure(
        valid_edges.selectExpr(
            "greatest(one, other) as high", "least(one, other) as low"
        ).distinct()
    )
    while True:
        min_neighbours = _find_min_neighbours(current_edges.frame)
        large_star = current_edges.frame.join(
            min_neighbours.lookup, col("low") == col("node"), "left"
        )
        large_star = materialize(
            large_star.selectExpr(
                "high", "coalesce(root, low) as low", "root is not null as moved"
            )
        )
        if (
            min_neighbours.rows == current_edges.rows
            and large_star.filter("moved").isEmpty()
        ):
            return min_neighbours.frame
        small_star = large_star.join(
            _find_min_neighbours(large_star).lookup, col("high") == col("node")
        )
        current_edges = materialize_and_measure(
            small_star.selectExpr(
                "if(low = root, high, low) as high", "root as low"
            ).distinct()
        )


def _find_min_neighbours(edges: DataFrame) -> Sized:
    return materialize_and_measure(
        edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("root"))
    )
