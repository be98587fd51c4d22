"""Test circulant MinHash, connected components and near deduplication against brute force."""

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from newsgauge.cluster import ScratchSpace
from newsgauge.llm import frames, near_dedup
from newsgauge.llm.circulant_minhash import CirculantMinHash, compute_num_bands
from newsgauge.llm.components import connected_components
from newsgauge.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from newsgauge.llm.shingles import ShingleSimilarity
from tests.llm import corpora


def shingles(text, size):
    words = corpora.split_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_dedup(texts, shingle_size, threshold):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    edges = (
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if left and Fraction(len(left & right), len(left | right)) >= threshold
    )
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingle_set), component_ids[n], component_ids[n] == n)
        for n, shingle_set in enumerate(shingle_sets)
    ]


def replace_words(words, num_changes, seed):
    positions = random.Random(seed).sample(range(len(words)), num_changes)
    return " ".join(
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    )


def test_signature_values_are_minima_under_circular_shifts():
    minhash = CirculantMinHash(bands=4, band_rows=3, seed=1, universe=64)
    elements = np.array([3, 17, 40, 63], np.uint64)
    shifted = (np.roll(minhash.second, -shift) for shift in range(12))
    expected = [permutation[minhash.first[elements]].min() for permutation in shifted]
    assert minhash.signature(elements).tolist() == expected


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = CirculantMinHash(bands=400, band_rows=5, seed=1)
    elements = np.random.default_rng(0).integers(0, 2**63, 5000).astype(np.uint64)
    signatures = np.array(
        [minhash.signature(elements[:4500]), minhash.signature(elements[500:])]
    )
    assert np.equal(*signatures).mean() == pytest.approx(0.8, abs=0.03)
    assert np.equal(*minhash.buckets(signatures)).mean() == pytest.approx(
        0.8**5, abs=0.07
    )
    assert (compute_num_bands(0.8, 5, 1e-6), compute_num_bands(1, 5, 1e-6)) == (35, 1)


def test_connected_components_of_path_star_and_self_loop(spark, frame):
    path = random.Random(0).sample(range(24), 24)
    edges = [
        *itertools.pairwise(path),
        *((900, n) for n in range(100, 400)),
        (50, 50),
        (61, 60),
    ]
    with ScratchSpace(spark) as scratch:
        actual = connected_components(frame(edges, "a long, b long"), scratch).collect()
    expected = reference_connected_components(set(itertools.chain(*edges)), edges)
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


def test_near_duplicates_match_brute_force(documents):
    numbered_words = [f"n{i}" for i in range(22)]
    texts = [*corpora.EDGE_CASE_TEXTS * 2, "ONE two", "É b c", "é b c"]
    # These two share exactly 17 of 20 shingles.
    texts += [" ".join(numbered_words), " ".join(numbered_words[:19])]
    texts += [replace_words(corpora.words(150, n % 4), n % 7, n) for n in range(160)]
    texts += [
        " ".join(corpora.words(200, "drift")[i : i + 100]) for i in range(0, 100, 7)
    ]
    random.Random(0).shuffle(texts)
    result = find_near_duplicates(
        documents(enumerate(texts)), ShingleSimilarity(3, 0.85), block_bytes=4000
    )
    assert sorted(result.collect()) == brute_force_dedup(texts, 3, Fraction(85, 100))


def test_large_groups_and_boilerplate_skip_tiled_comparison(documents, monkeypatch):
    member_counts = []
    original_links_in_tiles = near_dedup._links_in_tiles

    def spy_links_in_tiles(members, *args):
        member_counts.append(members.count())
        return original_links_in_tiles(members, *args)

    monkeypatch.setattr(near_dedup, "_links_in_tiles", spy_links_in_tiles)
    near_duplicates = [
        replace_words(corpora.words(200, "hot"), 1, n) for n in range(400)
    ]
    boilerplate = corpora.words(70, "boilerplate")
    distinct_texts = [
        " ".join(boilerplate + [f"own{n}x{i}" for i in range(25)]) for n in range(400)
    ]
    actual = sorted(
        find_near_duplicates(
            documents(enumerate(near_duplicates + distinct_texts))
        ).collect()
    )
    assert [row.component_id for row in actual] == [0] * 400 + list(range(400, 800))
    assert member_counts == [0]


def test_templated_page_pairs_are_compared_at_most_once(spark, documents):
    texts = [corpora.make_templated_page(n) for n in range(400)]
    comparisons = spark.sparkContext.accumulator(0)
    result = find_near_duplicates(documents(enumerate(texts)), comparisons=comparisons)
    expected = brute_force_dedup(texts, 5, Fraction(4, 5))
    assert sorted(result.collect()) == expected and not all(
        is_kept for *_, is_kept in expected
    )
    assert 0 < comparisons.value < len(texts) ** 2 / 2


def test_keeps_one_doc_id_per_group_and_preserves_columns(documents, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    first, second = (replace_words(corpora.words(200, 0), 1, seed) for seed in (1, 2))
    expected_rows = [
        ("a", first),
        ("a", first),
        (None, first),
        ("x", None),
        ("y", None),
        ("z", "other"),
    ]
    schema = "doc_id string, text string"
    result = drop_near_duplicates(
        documents([*expected_rows, ("b", second), ("b", second)], schema)
    )
    expected = documents(expected_rows, schema)
    assert result.columns == expected.columns
    assert corpora.sort_rows(result.collect()) == corpora.sort_rows(expected.collect())


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents([])).count() == 0
