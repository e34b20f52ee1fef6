"""Iterative graph algorithms whose iteration count grows logarithmically with path length.

Each iteration is checkpointed to the shared scratch folder. This truncates the lineage and limits
recomputation after an executor failure to one iteration.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from keytally.operators.joins import join_aggregate
from keytally.storage import RollingFolders, scratch_folder


class _IterationCheckpointer:
    """Checkpoints each iteration's result and counts its unconverged rows in the same job."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark, label)
        self._saved = RollingFolders(spark, keep=2)
        self._count = 0

    def save(self, rows: DataFrame, is_unconverged: Column) -> tuple[DataFrame, int]:
        self._count += 1
        path = f"{self._folder}/{self._count}"
        observation = Observation()
        observed = rows.observe(
            observation, count_if(is_unconverged).alias("unfinished")
        )
        self._saved.publish(path, observed.write.parquet)
        return (
            self._spark.read.schema(rows.schema).parquet(path),
            observation.get["unfinished"],
        )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` from its ``parent`` (another node or null).

    Both are null if the node's ancestor chain leads into a cycle. Uses pointer jumping: each
    iteration replaces a node's ancestor with that ancestor's own, doubling the distance covered.
    Resolved nodes are not looked up again, so a root with many descendants is not a hot join key.
    """
    is_root = col("parent").isNull()
    is_resolved = col("reached")
    checkpointer = _IterationCheckpointer(nodes.sparkSession, "roots")
    paths, n_unresolved = checkpointer.save(
        nodes.select(
            "node",
            coalesce("parent", "node").alias("ancestor"),
            (~is_root).cast("bigint").alias("depth"),
            is_root.alias("reached"),
        ),
        ~is_resolved,
    )
    prev_n_unresolved = None
    # Stop if an iteration resolves no nodes: the remaining ones can never reach a root.
    while n_unresolved and n_unresolved != prev_n_unresolved:
        unresolved = paths.filter(~is_resolved).alias("near")
        ancestors = paths.alias("far")
        extended = unresolved.join(
            ancestors, col("near.ancestor") == col("far.node")
        ).select(
            "near.node",
            "far.ancestor",
            (col("near.depth") + col("far.depth")).alias("depth"),
            "far.reached",
        )
        prev_n_unresolved = n_unresolved
        paths, n_unresolved = checkpointer.save(
            paths.filter(is_resolved).unionByName(extended), ~is_resolved
        )
    return paths.select(
        "node",
        when(is_resolved, col("ancestor")).alias("root"),
        when(is_resolved, col("depth")).alias("depth"),
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, label each node with its ``component``'s minimum node.

    The minimum node itself is omitted. This is the large-star/small-star algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014). It rewires edges, never increasing
    their count, until each component is a star. No adjacency lists are built: minima are partially
    aggregated before the shuffle, and adaptive query execution splits skewed joins on hub nodes.
    """
    edges = input_edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("lower")
    )
    checkpointer = _IterationCheckpointer(input_edges.sparkSession, "components")
    edges, n_changed = checkpointer.save(edges.distinct(), lit(True))
    while n_changed:
        edges, n_changed = checkpointer.save(
            _small_star(_large_star(edges)), col("moved")
        )
    return edges.select("node", col("lower").alias("component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return join_aggregate(edges, min_neighbours, "lower", "left").select(
        "node",
        coalesce("least", "lower").alias("lower"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Rewire each node and its other lower neighbours to point to the node's minimum neighbour."""
    is_min_neighbour = col("lower") == col("least")
    return (
        join_aggregate(edges, _min_neighbours(edges), "node")
        .groupBy(
            when(is_min_neighbour, col("node")).otherwise(col("lower")).alias("node"),
            col("least").alias("lower"),
        )
        .agg(bool_or(col("moved") | ~is_min_neighbour).alias("moved"))
    )
