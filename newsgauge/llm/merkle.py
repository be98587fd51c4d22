"""A Merkle manifest: a root hash for a dataset and an inclusion proof for each row.

The leaves of each group, such as a source, form a tree, and the groups' subroots form a top-level
tree. Leaves are split into aligned partitions, each of which hashes its own subtree. The partition
roots are then combined in a butterfly exchange. In round r, partitions whose indices differ only in
digit r exchange their current roots, and each computes the parent hash independently. After the
last round every partition has the root and all sibling hashes on its path, so no top-down pass is
needed.

Digests are lowercase hex SHA-256. A parent is the digest of its children's concatenated digests.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.cluster import ScratchSpace, materialize
from newsgauge.llm import frames
from newsgauge.operators.ranking import with_row_numbers

PROOF_SCHEMA = "array<struct<before: string, after: string>>"

_DIGEST_LENGTH = 64
_PARTITION_COLUMNS = ["tree", "part"]


def leaf_digest(*fields: Column | str) -> Column:
    """Hash the fields, encoding each as ``<byte length>:<text>``, or as ``-`` if null."""
    texts = (
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in prefixed)), 256)


def build_manifest(
    leaves: DataFrame,
    *,
    key: str = "doc_id",
    group: str = "source",
    fanout: int = 16,
    local_levels: int = 2,
) -> DataFrame:
    """Add ``position``, ``subroot``, ``root`` and ``proof`` to rows that have a ``leaf`` digest.

    Each group's leaves are sorted by ``key``, and ``position`` is their zero-based index. Every run
    of ``fanout`` nodes, including a shorter final run, is hashed into a parent until only the
    subroot remains. The subroots, sorted by group, are combined into the root in the same way.
    ``proof`` has one step per level, from the leaf up, holding the concatenated siblings ``before``
    and ``after`` the node. The partition size, ``fanout ** local_levels`` leaves, does not affect
    the result.

    Null groups and keys sort first. Ties on the key are broken by leaf digest, duplicate rows
    become separate leaves, and a null leaf raises an error. Empty input yields empty output. Other
    columns pass through unless they have the same name as an added column. They are included in the
    shuffle, so drop the hashed text columns first.
    """
    if fanout < 2 or local_levels < 0:
        raise ValueError(
            "a node needs room for two children, and a partition for one leaf"
        )
    leaf = F.coalesce("leaf", F.raise_error("every row needs a leaf digest")).alias(
        "node"
    )
    # Wrap the group in a struct to make the join key null-safe.
    tree = F.struct(F.col(group).alias("name")).alias("tree")
    rows = frames.pack_row(leaves, tree, F.col(key).alias("key"), leaf)

    with frames.phases(leaves.sparkSession) as scratch:
        indexed = materialize(
            _with_positions(rows, ["tree"], ["key", "node"], scratch), "leaves"
        )
        local_proofs = _hash_partitions(indexed, fanout, local_levels)
        partition_roots = local_proofs.filter(
            F.col("position") % fanout**local_levels == 0
        )
        upper_proofs = _build_upper_proofs(
            partition_roots.select(*_PARTITION_COLUMNS, "node"), fanout, scratch
        )
        upper_proofs = materialize(upper_proofs, "upper-proofs")

    manifest = local_proofs.join(upper_proofs.hint("shuffle_hash"), _PARTITION_COLUMNS)
    manifest = manifest.withColumn("proof", F.concat("proof", "upper_proof"))
    return frames.unpack_row(manifest, "position", "subroot", "root", "proof")


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the root from a leaf and its proof. A modified row yields a different root."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["before"], node, step["after"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def verify_rows(leaves: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Add ``verified``: whether the manifest has a valid proof from the row's ``leaf`` to ``root``.

    Only the root needs to come from a trusted source. Each input row is returned exactly once.
    """
    valid_leaves = (
        manifest.filter(compute_root_from_proof("leaf") == root)
        .select("leaf")
        .distinct()
    )
    joined = frames.pack_row(leaves, F.col("leaf")).join(
        valid_leaves.withColumn("verified", F.lit(True)), "leaf", "left"
    )
    return frames.unpack_row(joined.fillna({"verified": False}), "verified")


def _with_positions(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Number each group's rows using range partitioning, which splits large groups and duplicates."""
    rows = scratch.store(
        rows.withColumn("serial", F.monotonically_increasing_id()), "unsorted"
    )
    partitioned = rows.repartitionByRange(*group_cols, *order_cols, "serial").drop(
        "serial"
    )
    partitioned = scratch.store(
        partitioned.withColumn("bucket", F.spark_partition_id()), "ranges"
    )
    return with_row_numbers(partitioned, group_cols, order_cols, "position").drop(
        "bucket"
    )


def _hash_partitions(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Hash each leaf up to the root of its partition (``part``), building its local proof."""
    part = _int_div(F.col("position"), fanout**levels)
    rows = leaves.withColumns({"part": part, "proof": F.array().cast(PROOF_SCHEMA)})
    for width in _powers(fanout, below=fanout**levels):
        index = _int_div(F.col("position"), width)
        window = Window.partitionBy(
            *_PARTITION_COLUMNS, _int_div(index, fanout)
        ).orderBy("position")
        window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        siblings = F.collect_list(
            F.when(F.col("position") % width == 0, F.col("node"))
        ).over(window)
        rows = _hash_to_parent(
            rows.withColumn("run", F.array_join(siblings, "")), index, fanout
        )
    return rows


def _build_upper_proofs(
    partitions: DataFrame, fanout: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute each partition's ``subroot``, the ``root``, and the ``upper_proof`` up to the root.

    In the exchange within a tree, each partition has its own rank (``seat``). In the exchange across
    trees, all partitions of a tree hold the same node, so they share a rank and only the first sends.
    """
    partitions = scratch.store(partitions, "partitions")
    part_counts = partitions.groupBy("tree").agg(F.count("*").alias("parts"))
    trees = scratch.store(_with_positions(part_counts, [], ["tree"], scratch), "trees")
    tree_count, max_parts = trees.agg(F.count("*"), F.max("parts")).first()

    members = frames.skew_join(partitions, trees, "tree", F.col("part"), "inner")
    members = members.withColumn("proof", F.array().cast(PROOF_SCHEMA))
    within_tree = {
        "arena": "position",
        "seat": "part",
        "seats": "parts",
        "sends": "true",
    }
    members = members.withColumns(
        {name: F.expr(value) for name, value in within_tree.items()}
    )
    members = _butterfly_exchange(members, max_parts or 0, fanout, scratch)

    across_trees = {
        "arena": "0",
        "seat": "position",
        "seats": f"{tree_count}L",
        "sends": "part = 0",
    }
    members = members.withColumns(
        {name: F.expr(value) for name, value in across_trees.items()}
    )
    members = _butterfly_exchange(
        members.withColumn("subroot", F.col("node")), tree_count, fanout, scratch
    )
    return members.selectExpr(
        *_PARTITION_COLUMNS, "subroot", "node AS root", "proof AS upper_proof"
    )


def _butterfly_exchange(
    members: DataFrame, max_ranks: int, fanout: int, scratch: ScratchSpace
) -> DataFrame:
    """Hash each ``node`` up to the root of its exchange group (``arena``), extending its ``proof``.

    ``seat`` is a member's rank in the group and ``seats`` is the number of ranks. If the last subtree
    is incomplete, it is padded with relay rows. Relays have no leaves, but they receive that
    subtree's roots like its other members, so every rank has all the peers it needs.
    """
    rank, num_ranks = F.col("seat"), F.col("seats")
    strides = list(_powers(fanout, below=max_ranks))
    if not strides:
        return members
    last_stride = F.greatest(
        F.lit(1), *(F.when(num_ranks > stride, stride) for stride in strides)
    )
    relays = members.filter(F.col("sends") & (rank < F.pmod(-num_ranks, last_stride)))
    relays = relays.select("arena", (rank + num_ranks).alias("seat"), "sends")
    members = members.unionByName(relays, allowMissingColumns=True)

    message = F.when(
        F.col("sends") & F.col("node").isNotNull(), F.struct("seat", "node")
    )
    siblings = F.array_join(F.sort_array(F.collect_list(message))["node"], "").alias(
        "run"
    )
    for stride in strides:
        index = _int_div(rank, stride)
        peer_key = F.array("arena", _int_div(index, fanout), rank % stride)
        gathered = frames.with_group_aggregates(
            members.withColumn("circle", peer_key), "circle", "part", siblings
        )
        members = scratch.store(
            _hash_to_parent(gathered, index, fanout).drop("circle"), "exchange"
        )
    return members.filter(F.col("part").isNotNull())


def _hash_to_parent(rows: DataFrame, index: Column, fanout: int) -> DataFrame:
    """Replace ``node``, at ``index`` in its level, with the hash of its sibling group (``run``)."""
    siblings = F.col("run")
    offset = (index % fanout).cast("int") * _DIGEST_LENGTH
    has_parent = F.octet_length(siblings) > F.when(
        index == 0, _DIGEST_LENGTH
    ).otherwise(0)
    before = F.left(siblings, offset)
    after = F.substr(siblings, offset + _DIGEST_LENGTH + 1)
    step = F.struct(before.alias("before"), after.alias("after"))
    updates = {"node": F.sha2(siblings, 256), "proof": F.array_append("proof", step)}
    return rows.withColumns(
        {
            name: F.when(has_parent, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    ).drop("run")


def _powers(base: int, below: int) -> Iterator[int]:
    power = 1
    while power < below:
        yield power
        power *= base


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
