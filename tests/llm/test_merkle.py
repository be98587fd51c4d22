"""Test the butterfly-exchange Merkle manifest against a reference tree built level by level."""

import pytest
from pyspark.sql import functions as F

from newsgauge.llm import frames
from newsgauge.llm.merkle import (
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    verify_rows,
)
from tests.llm import corpora, plain_merkle

DOCS_SCHEMA = "doc_id long, source string, text string"
ADDED_COLUMNS = ["position", "subroot", "root", "proof"]


def with_leaf_digests(docs):
    return docs.withColumn("leaf", leaf_digest("doc_id", "source", "text")).drop("text")


def assert_matches_reference_tree(documents, rows, fanout=16, **options):
    manifest = build_manifest(
        with_leaf_digests(documents(rows, DOCS_SCHEMA)), fanout=fanout, **options
    )
    assert manifest.columns == [
        "doc_id",
        "source",
        *corpora.CONFLICTING_COLUMN_NAMES,
        "leaf",
        *ADDED_COLUMNS,
    ]
    result = manifest.select(
        "doc_id", "source", "leaf", *ADDED_COLUMNS, compute_root_from_proof("leaf")
    ).collect()
    assert all(row[-1] == row.root for row in result)
    leaves = [(*row[:2], plain_merkle.hash_leaf(*row)) for row in rows]
    actual = [(*row[:6], list(map(tuple, row.proof))) for row in result]
    assert corpora.sort_rows(actual) == corpora.sort_rows(
        plain_merkle.manifest(leaves, fanout)
    )


@pytest.mark.parametrize(("fanout", "local_levels"), [(3, 0), (4, 1)])
def test_proofs_match_reference_across_tree_sizes(
    documents, monkeypatch, fanout, local_levels
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    rows = [
        (7 * n % 101, f"s{size}", "text") for size in range(1, 71) for n in range(size)
    ]
    assert_matches_reference_tree(documents, rows, fanout, local_levels=local_levels)


def test_handles_nulls_ties_duplicates_and_skewed_source(documents):
    sources = [None, "", "Z", "a", "é", "\uffff", "\U0001f525"]
    rows = [
        (n, source, text)
        for source in sources
        for n, text in enumerate(corpora.EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, None, None),
        (None, "a", "x"),
        (3, "a", "same key"),
        *[(-5, "Z", "again")] * 40,
    ]
    rows += [(n, "hot", str(n)) for n in range(4097)]
    assert_matches_reference_tree(documents, rows)


def test_handles_single_leaf_and_empty_input(documents):
    assert_matches_reference_tree(documents, [(1, "web", "alone")])
    assert build_manifest(with_leaf_digests(documents([], DOCS_SCHEMA))).collect() == []


def test_verifies_only_unchanged_rows_with_valid_proofs(documents):
    rows = [(n, f"s{n % 3}", f"Text {n}") for n in range(40)]
    manifest = build_manifest(with_leaf_digests(documents(rows, DOCS_SCHEMA)))
    root = manifest.first().root
    forged_leaf = F.when(
        F.col("doc_id") == 1, plain_merkle.hash_leaf(1, "s1", "forged")
    )
    manifest = manifest.withColumn("leaf", forged_leaf.otherwise(F.col("leaf")))

    tampered_rows = [
        (0, "s0", "text 0"),
        (1, "s1", "forged"),
        (99, "s0", None),
        rows[2],
        *rows[2:],
    ]
    result = verify_rows(
        with_leaf_digests(documents(tampered_rows, DOCS_SCHEMA)), manifest, root
    )
    expected = [(row[0], row in rows) for row in tampered_rows]
    assert sorted(result.select("doc_id", "verified").collect()) == sorted(expected)
