"""Near-duplicate detection by circulant MinHash, LSH banding and exact Jaccard verification.

Any two similar documents that share a bucket end up in the same connected component, without
enumerating all pairs in the bucket:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with the smallest node in each of its buckets. This resolves a cluster of
   near duplicates of any size in linear time.
3. In buckets that still span multiple components, nodes are pruned if too few of their shingles
   occur in other components to reach the threshold. This removes texts that only share boilerplate.
4. The remaining nodes outside a bucket's largest component are compared with the whole bucket in
   tiles of bounded size. Exact filters limit each pair to at most one comparison across all bands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsgauge.cluster import (
    ScratchSpace,
    materialize,
    salted_join,
    repartition_if_needed,
)
from newsgauge.llm import frames
from newsgauge.llm.circulant_minhash import CirculantMinHash, compute_num_bands
from newsgauge.llm.components import connected_components
from newsgauge.llm.shingles import ShingleSimilarity
from newsgauge.llm.texts import WORD_PATTERN, map_slices, sizes_to_offsets
from newsgauge.llm.tiles import find_tile_links

# Per-node overhead in a tile, excluding shingles. This also bounds the number of rows per tile.
_ROW_BYTES = 512


def find_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    band_rows: int = 5,
    miss_chance: float = 1e-6,
    block_bytes: int = 512 * 1024,
    seed: int = 42,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of similar texts, and the
    row with that id is kept. Every edge is verified on the full shingle sets of untruncated texts.
    The number of bands is chosen so that a pair exactly at the threshold shares no bucket with
    probability at most ``miss_chance``. ``comparisons`` counts the pairs compared in tiles; a high
    count suggests templated pages.

    Null, empty and blank texts match nothing and are kept. So are rows with a null id, which get a
    null component. Duplicate rows get identical results; different texts with the same id may have
    their edges merged. Empty input yields empty output, and other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    bands = compute_num_bands(similarity.threshold, band_rows, miss_chance)
    sketch = _sketch(F.col("text"), similarity, bands, band_rows, seed).alias("sketch")
    sketches = repartition_if_needed(rows).select("id", sketch)

    with frames.phases(docs.sparkSession) as scratch:
        sketches = scratch.store(sketches.select("id", "sketch.*"), "sketches")
        sketches = sketches.withColumn("salt", frames.compute_salt("id"))
        is_matchable = F.col("id").isNotNull() & (F.col("size") > 0)
        nodes = (
            sketches.filter(is_matchable)
            .groupBy("digest", "size", "buckets")
            .agg(
                F.min("id").alias("node"),
                frames.salt_bitmask_agg(F.col("salt")).alias("salts"),
            )
        )
        nodes = scratch.store(nodes, "shingle-sets")
        components = _cluster_nodes(
            nodes, rows, similarity, block_bytes, comparisons, scratch
        )

        assignments = _with_component(nodes, components).select(
            "digest", "salts", "component"
        )
        clustered = sketches.filter(is_matchable).join(
            frames.explode_salts(assignments), ["digest", "salt"]
        )
        singletons = sketches.filter(~is_matchable).withColumn("component", F.col("id"))
        results = clustered.unionByName(singletons).select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.col("component").alias("component_id"),
            F.col("id").eqNullSafe(F.col("component")).alias("kept"),
        )
        return materialize(results, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one document per component found by ``find_near_duplicates``, with all its columns.

    Rows with the same id are treated as one document and are kept or dropped together.
    """
    results = find_near_duplicates(docs, similarity, id_column=id_column, text=text)
    keep_flags = results.groupBy(F.col(id_column).alias("id")).agg(
        F.bool_or("kept").alias("kept")
    )
    duplicate_ids = frames.broadcast_if_small(
        keep_flags.filter(~F.col("kept")).select("id")
    )
    rows = frames.pack_row(docs, F.col(id_column).alias("id"))
    return frames.unpack_row(rows.join(duplicate_ids, "id", "left_anti"))


def _sketch(
    text: Column, similarity: ShingleSimilarity, bands: int, band_rows: int, seed: int
) -> Column:
    """Compute the size and digest of a text's shingle set, and its LSH bucket in each band."""

    def compute_sketches(texts: pa.Array, minhash: CirculantMinHash) -> pa.StructArray:
        sets = list(similarity.hashed_sets(texts))
        buckets = minhash.buckets(
            np.array([minhash.signature(hashes) for hashes in sets])
        )
        fields = {
            "size": [len(hashes) for hashes in sets],
            "digest": [
                hashlib.blake2b(hashes, digest_size=16).digest() for hashes in sets
            ],
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * bands, buckets.ravel()
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    @F.arrow_udf("size long, digest binary, buckets array<long>")
    def circulant_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        minhash = CirculantMinHash(bands, band_rows, seed)
        for texts in batches:
            yield map_slices(lambda chunk: compute_sketches(chunk, minhash), texts)

    return circulant_minhash(text)


def _cluster_nodes(
    nodes: DataFrame,
    rows: DataFrame,
    similarity: ShingleSimilarity,
    block_bytes: int,
    comparisons: Accumulator | None,
    scratch: ScratchSpace,
) -> DataFrame:
    members = frames.with_group_aggregates(
        nodes.select("node", "size", F.explode("buckets").alias("bucket")),
        "bucket",
        "node",
        F.min("node").alias("leader"),
        F.count("*").alias("count"),
        having=F.col("count") > 1,
    )
    members = scratch.store(members.filter("node != leader"), "bucket-members")
    candidate_ids = members.select(
        F.explode(F.array("node", "leader")).alias("node")
    ).distinct()
    texts = rows.toDF("node", "text").join(
        frames.broadcast_if_small(candidate_ids), "node", "left_semi"
    )
    texts = scratch.store(
        texts.filter(F.col("text").rlike(WORD_PATTERN)).distinct(), "candidate-texts"
    )
    edges = _verify_pairs(members.select("node", "leader"), texts, similarity)
    components = connected_components(edges, scratch)

    large_buckets = members.filter(F.col("count") > 2).select("bucket", "node", "size")
    unresolved = _filter_multi_component_buckets(
        _with_component(large_buckets, components)
    )
    unresolved = scratch.store(unresolved, "mixed-buckets")
    if unresolved.isEmpty():
        return components
    candidates = _filter_by_shingle_overlap(unresolved, texts, similarity, scratch)
    unresolved = scratch.store(
        unresolved.join(candidates, "node", "left_semi"), "open-buckets"
    )
    sets = candidates.join(nodes.select("node", "buckets"), "node")
    edges = _links_in_tiles(unresolved, sets, similarity, block_bytes, comparisons)
    edges = scratch.store(edges, "links")
    if edges.isEmpty():
        return components
    return connected_components(
        components.union(_verify_pairs(edges, texts, similarity)), scratch
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Keep the node pairs that are similar when compared on their actual words, not on hashes."""
    pairs = pairs.toDF("node", "leader").distinct().join(texts, "node")
    leader_texts = texts.toDF("leader", "leader_text")
    pairs = salted_join(pairs, leader_texts, "leader", F.col("node"), "inner")

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_pairs = zip(batch["text"], batch["leader_text"])
            is_similar = [
                similarity.are_alike(left.as_py(), right.as_py())
                for left, right in text_pairs
            ]
            yield batch.select(["node", "leader"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    return pairs.mapInArrow(filter_similar, pairs.select("node", "leader").schema)


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("mixed")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    return frames.with_group_aggregates(
        members, "bucket", "node", _has_multiple_components(), having=F.col("mixed")
    ).drop("mixed")


def _filter_by_shingle_overlap(
    members: DataFrame,
    texts: DataFrame,
    similarity: ShingleSimilarity,
    scratch: ScratchSpace,
) -> DataFrame:
    """Keep the nodes that share enough ``shingles`` with other components to possibly match."""

    def hash_shingle_sets(chunk: pa.Array) -> pa.ListArray:
        sets = list(similarity.hashed_sets(chunk))
        offsets = sizes_to_offsets(np.array([len(hashes) for hashes in sets]))
        return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    @F.arrow_udf("array<long>")
    def shingle_hashes(batch: pa.Array) -> pa.Array:
        return map_slices(hash_shingle_sets, batch)

    nodes = frames.broadcast_if_small(
        members.select("node", "component", "size").distinct()
    )
    sets = (
        texts.join(nodes, "node")
        .withColumn("shingles", shingle_hashes("text"))
        .drop("text")
    )
    sets = scratch.store(sets, "shingles")
    shingles = sets.withColumn("shingle", F.explode("shingles"))
    shared_shingles = frames.with_group_aggregates(
        shingles.drop("shingles"),
        "shingle",
        "node",
        _has_multiple_components(),
        having=F.col("mixed"),
    )
    overlap_counts = shared_shingles.groupBy("node", "size").count()
    candidates = overlap_counts.filter(
        similarity.reaches(F.col("count"), F.col("size"))
    ).select("node")
    return scratch.store(
        sets.select("node", "shingles").join(candidates, "node"), "open-sets"
    )


def _links_in_tiles(
    members: DataFrame,
    sets: DataFrame,
    similarity: ShingleSimilarity,
    block_bytes: int,
    comparisons: Accumulator | None,
) -> DataFrame:
    """Compare the nodes outside each bucket's largest component with the whole bucket, in tiles."""
    members = members.withColumn("salt", frames.compute_salt("node"))
    component_bytes = F.sum(8 * F.col("size") + _ROW_BYTES).alias("bytes")
    buckets = (
        members.groupBy("bucket", "component")
        .agg(component_bytes, frames.salt_bitmask_agg(F.col("salt")).alias("salts"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("bytes", "component"))["component"].alias("largest"),
            F.ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias(
                "left_blocks"
            ),
            F.ceil(F.sum("bytes") / block_bytes).alias("right_blocks"),
            F.bit_or("salts").alias("salts"),
        )
        .filter(F.col("left_blocks") > 0)
    )

    def assign_tiles(own_side: str, other_side: str) -> Column:
        block = F.pmod(F.xxhash64("node", "bucket"), F.col(f"{own_side}_blocks"))

        def build_tile(other_block: Column) -> Column:
            blocks = {own_side: block, other_side: other_block}
            block_cols = (blocks[side].alias(side) for side in ("left", "right"))
            return F.struct(*block_cols, F.lit(own_side == "left").alias("is_left"))

        return F.transform(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1), build_tile
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        edges, num_compared = find_tile_links(tile, similarity)
        if comparisons is not None:
            comparisons.add(num_compared)
        return edges

    outside_largest = F.col("component") != F.col("largest")
    right_tiles = assign_tiles("right", "left")
    tiles = F.when(
        outside_largest, F.concat(assign_tiles("left", "right"), right_tiles)
    ).otherwise(right_tiles)
    node_type = members.schema["node"].dataType
    return (
        members.join(frames.explode_salts(buckets), ["bucket", "salt"])
        .join(sets, "node")
        .select(
            *sets.columns,
            "bucket",
            "component",
            outside_largest.alias("outer"),
            F.inline(tiles),
        )
        .groupBy("bucket", "left", "right")
        .applyInArrow(
            compare_tile, StructType().add("node", node_type).add("other", node_type)
        )
    )
