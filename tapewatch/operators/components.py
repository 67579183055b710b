"""Connected components by randomized contraction.

Each pass maps every vertex to the lowest-hash vertex among itself and its neighbours, relabels the
edges and drops self-loops. This removes a constant fraction of the vertices, so even long chains
converge in a logarithmic number of passes (Boegeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.workspace import materialize


def _relabel_vertices(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.withColumnRenamed("vertex", column), column, "left")
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge ``(a, b)`` in both directions as ``(vertex, neighbour)`` rows."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (vertex, neighbour)")


def with_components(
    df: DataFrame, vertex_col: str, edges: DataFrame, ordered_passes: int = 0
) -> DataFrame:
    """Add ``component``, a representative vertex of each component connected by edges ``(a, b)``.

    The first ``ordered_passes`` passes contract by smallest vertex ID instead of by hash. This
    converges immediately if most edges lead to the smallest vertex in their component.
    """
    labelled = df.withColumn("component", F.col(vertex_col))
    for iteration in count():
        if edges.isEmpty():
            return labelled
        priorities = [
            F.struct(
                F.xxhash64(F.lit(iteration), name).alias("lot"),
                F.col(name).alias("name"),
            )
            for name in ("vertex", "neighbour")
        ]
        min_by_id = F.min(F.least("vertex", "neighbour"))
        min_by_hash = F.min(F.least(*priorities))["name"]
        target = (min_by_id if iteration < ordered_passes else min_by_hash).alias(
            "target"
        )
        mapping = materialize(symmetrize_edges(edges).groupBy("vertex").agg(target))
        contracted = _relabel_vertices(
            _relabel_vertices(edges, "a", mapping), "b", mapping
        )
        edges = materialize(contracted.filter(F.col("a") != F.col("b")).distinct())
        labelled = _relabel_vertices(labelled, "component", mapping)
