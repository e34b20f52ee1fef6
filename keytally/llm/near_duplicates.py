"""Near-duplicate clustering using Order MinHash and banded alignment.

Texts that share an LSH key fall into the same *bucket*. The clusters are exactly the connected
components of the graph whose edges join texts that share a bucket and pass the alignment check.
They are computed without materializing all pairs in a bucket:

1. Exact duplicates are collapsed into a single *node*.
2. Every node is aligned with the pivot (smallest node) of each of its buckets, which connects most
   duplicates.
3. Only buckets that still contain multiple components are kept. Nodes that share too few shingles
   with other components to match any of them, such as those that only share boilerplate, are pruned.
4. The remaining buckets are split into tiles of bounded size. Each tile compares the nodes outside
   the bucket's largest component with all others, and emits only edges that merge two components.

Every step is materialized to shared storage, so losing an executor recomputes at most one step.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from keytally.llm.arrays import flatten_lists, list_array
from keytally.llm.batches import (
    Columns,
    build_arrow_table,
    map_batches,
    map_texts,
    select_texts,
)
from keytally.llm.order_minhash import OrderMinHash
from keytally.llm.tables import materialize_step
from keytally.operators.graphs import connected_components
from keytally.operators.joins import join_aggregate
from keytally.storage import scratch_folder, temporary_folder

# A node's weight is its shingle count. This minimum bounds the number of nodes per tile.
_MIN_WEIGHT = 256


def _compute_sketches(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> Columns:
        shingles, offsets = method.shingles(texts)
        keys = method.keys(shingles, offsets).view(np.int64)
        spans = pairwise(offsets.tolist())
        return {
            "digest": [
                hashlib.blake2b(shingles[a:b], digest_size=16).digest()
                for a, b in spans
            ],
            "weight": np.maximum(np.diff(offsets), _MIN_WEIGHT),
            "buckets": list_array(
                keys.ravel(), np.arange(len(offsets)) * method.tables
            ),
        }

    return map_texts(
        docs, sketch_texts, "digest BINARY, weight BIGINT, buckets ARRAY<BIGINT>"
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each bucket's non-pivot members, with its ``pivot`` (smallest node) and ``size``."""
    members = nodes.select("node", "weight", explode("buckets").alias("bucket"))
    agg_exprs = F.min("node").alias("pivot"), count("*").alias("size")
    shared_buckets = members.groupBy("bucket").agg(*agg_exprs).filter("size > 1")
    return join_aggregate(members, shared_buckets, "bucket").filter("node != pivot")


def _compute_shingles(
    docs: DataFrame, members: DataFrame, method: OrderMinHash
) -> DataFrame:
    def shingle_texts(texts: pa.Array) -> Columns:
        shingles, offsets = method.shingles(texts)
        return {"shingles": list_array(shingles.view(np.int64), offsets)}

    candidate_ids = members.select(
        explode(array("node", "pivot")).alias("doc_id")
    ).distinct()
    texts = select_texts(docs).join(candidate_ids, "doc_id", "left_semi").distinct()
    return map_texts(texts, shingle_texts, "shingles ARRAY<BIGINT>").withColumnRenamed(
        "doc_id", "node"
    )


def _find_pivot_edges(
    members: DataFrame, shingles: DataFrame, method: OrderMinHash
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            is_match = [
                method.are_near(
                    node_shingles.values.to_numpy(), pivot_shingles.values.to_numpy()
                )
                for node_shingles, pivot_shingles in zip(
                    batch["shingles"], batch["pivot_shingles"]
                )
            ]
            yield {
                "a": batch["node"].filter(is_match),
                "b": batch["pivot"].filter(is_match),
            }

    pairs = members.select("node", "pivot").distinct()
    pairs = pairs.join(shingles, "node").join(
        shingles.toDF("pivot", "pivot_shingles"), "pivot"
    )
    return map_batches(pairs, verify_pairs, "a BIGINT, b BIGINT")


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's ``component``, defaulting to its ``node`` if that node has no edges."""
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding ``total`` weight and ``largest`` component.

    ``is_stray`` flags members outside the largest component. Buckets with identical membership are
    deduplicated.
    """
    components = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"), bit_xor(xxhash64("node")).alias("roster")
    )
    buckets = components.groupBy("bucket").agg(
        F.max(struct("weight", "component")).alias("largest"),
        F.sum("weight").alias("total"),
        bit_xor("roster").alias("roster"),
    )
    bucket_groups = buckets.filter("total > largest.weight").groupBy(
        "roster", "largest", "total"
    )
    filtered = members.join(
        bucket_groups.agg(F.min("bucket").alias("bucket")).drop("roster"), "bucket"
    )
    return filtered.withColumn("is_stray", col("component") != col("largest.component"))


def _find_isolated_nodes(
    mixed: DataFrame, shingles: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Find ``is_stray`` nodes that share too few shingles with other components to match any.

    Shingles shared only within a node's own component are not counted. Otherwise, pages built from
    the same template and each crawled twice would all be compared with one another.
    """
    nodes = mixed.groupBy("node", "component").agg(
        bool_or("is_stray").alias("is_stray")
    )
    node_shingles = (
        shingles.join(nodes, "node")
        .withColumn("length", size("shingles"))
        .select(*nodes.columns, "length", explode("shingles").alias("shingle"))
    )
    is_shared = (F.min("component") < F.max("component")).alias("in_several")
    shared = (
        node_shingles.groupBy("shingle")
        .agg(is_shared)
        .filter("in_several")
        .select("shingle")
    )
    unshared = join_aggregate(
        node_shingles.filter("is_stray"), shared, "shingle", "left_anti"
    )
    overlap = unshared.groupBy("node", "length").agg(
        (col("length") - count("*")).alias("common")
    )
    return overlap.filter(col("common") < floor(method.threshold * col("length")))


def _tiles(mixed: DataFrame, part_shingles: int) -> DataFrame:
    """Hash-partition each bucket and replicate its nodes to tiles, which are pairs of partitions.

    ``is_stray`` nodes are assigned only to the first partitions, which are paired with every
    partition. The other nodes are replicated only to tiles that include one of those partitions.
    """
    num_parts = ceil(col("total") / part_shingles)
    num_probe_parts = ceil((col("total") - col("largest.weight")) / part_shingles)
    part_id = pmod(
        xxhash64("node"), when(col("is_stray"), num_probe_parts).otherwise(num_parts)
    )
    num_replicas = when(col("is_stray"), num_parts).otherwise(num_probe_parts)
    replicated = mixed.select(
        "bucket",
        "node",
        "component",
        "is_stray",
        part_id.alias("part"),
        explode(sequence(lit(0), num_replicas - 1)).alias("partner"),
    )
    tile_keys = {"low": least("part", "partner"), "high": greatest("part", "partner")}
    return replicated.withColumns(tile_keys).drop("partner")


def _find_tile_edges(tile: pa.Table, method: OrderMinHash) -> pa.Table:
    """Return a spanning forest of the near-duplicate edges between a tile's components."""
    tile = tile.sort_by("node")
    shingles, offsets = flatten_lists(tile["shingles"].combine_chunks())
    codes = pc.dictionary_encode(pa.array(shingles)).indices.to_numpy().astype(np.intp)
    sequences = np.split(codes, offsets[1:-1])
    lengths = np.diff(offsets)
    components = tile["component"].to_numpy().copy()
    part_ids = tile["part"].to_numpy()
    paired_part_ids = tile["low"].to_numpy() + tile["high"].to_numpy() - part_ids
    in_probe = np.zeros(len(codes), dtype=np.int32)
    edges = []
    for probe in np.flatnonzero(tile["is_stray"].to_numpy()):
        in_probe[sequences[probe]] = 1
        overlap = np.add.reduceat(in_probe[codes], offsets[:-1], dtype=np.int32)
        in_probe[sequences[probe]] = 0
        is_candidate = overlap >= method.needed_matches(lengths, lengths[probe])
        for candidate in np.flatnonzero(
            is_candidate & (part_ids == paired_part_ids[probe])
        ):
            edge = components[probe], components[candidate]
            if edge[0] != edge[1] and method.are_near(
                sequences[probe], sequences[candidate]
            ):
                components[components == edge[0]] = edge[1]
                edges.append(edge)
    a, b = np.array(edges, dtype=np.int64).reshape(-1, 2).T
    return build_arrow_table(a=a, b=b)


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash(), part_shingles: int = 1 << 17
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's smallest id) and ``is_duplicate`` per row.

    Texts with no words, including nulls, are duplicates of each other. Different texts with the
    same smallest id share a cluster. A row with a null id has no cluster and is never a duplicate.
    ``part_shingles`` controls the tile size and does not affect the result.
    """
    spark = docs.sparkSession
    scratch_dir = scratch_folder(docs.sparkSession, "near-duplicates")
    sketches = materialize_step(
        _compute_sketches(docs, method), f"{scratch_dir}/sketches"
    )
    by_sketch = sketches.filter("doc_id IS NOT NULL").groupBy(
        "digest", "weight", "buckets"
    )
    nodes = materialize_step(
        by_sketch.agg(F.min("doc_id").alias("node")), f"{scratch_dir}/nodes"
    )

    with temporary_folder(spark, "candidates") as temp_dir:
        members = materialize_step(_find_shared_buckets(nodes), f"{temp_dir}/members")
        shingles = materialize_step(
            _compute_shingles(docs, members, method), f"{temp_dir}/shingles"
        )
        edges = materialize_step(
            _find_pivot_edges(members, shingles, method), f"{temp_dir}/pivot-links"
        )
        pivot_components = connected_components(edges)

        columns = ("bucket", "node", "weight", "component")
        labelled = _with_components(
            members.filter("size > 2"), pivot_components
        ).select(*columns)
        mixed = materialize_step(
            _filter_multi_component_buckets(labelled).select(*columns, "is_stray"),
            f"{temp_dir}/mixed",
        )
        isolated_nodes = _find_isolated_nodes(mixed, shingles, method)
        candidates = materialize_step(
            mixed.join(isolated_nodes, "node", "left_anti"), f"{temp_dir}/linkable"
        )
        tiles = _tiles(_filter_multi_component_buckets(candidates), part_shingles).join(
            shingles, "node"
        )
        edges = tiles.groupBy("bucket", "low", "high").applyInArrow(
            lambda tile: _find_tile_edges(tile, method), "a BIGINT, b BIGINT"
        )
        merged_components = connected_components(
            materialize_step(edges, f"{temp_dir}/tile-links")
        )

    rows = sketches.join(nodes.select("digest", "node"), "digest", "left")
    for components in (pivot_components, merged_components):
        rows = _with_components(rows, components).select(
            "doc_id", col("component").alias("node")
        )
    class_id = when(col("doc_id").isNotNull(), col("node"))
    is_duplicate = ~class_id.eqNullSafe(col("doc_id"))
    return rows.select(
        "doc_id", class_id.alias("class_id"), is_duplicate.alias("is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each cluster, with all its columns.

    An id with multiple texts is dropped only if all of them are duplicates, so no cluster is lost.
    """
    by_id = cluster_near_duplicates(docs, method).groupBy("doc_id")
    duplicates = (
        by_id.agg(bool_and("is_duplicate").alias("goes"))
        .filter("goes")
        .select("doc_id")
    )
    retained_docs = docs.join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])
