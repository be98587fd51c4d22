"""Tests for shuffles, splits and folds: exact sizes and reproducible pseudorandom assignment."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsgauge.operators.sampling import (
    compute_fold_sizes,
    shuffle_rows,
    compute_split_sizes,
    stratified_folds,
    stratified_split,
)

SCHEMA = "label int, doc_id bigint"
label_counts = st.lists(st.integers(0, 10**12), min_size=1, max_size=4).map(
    lambda counts: dict(enumerate(counts))
)


def keys(num_fake, num_real):
    return [(0, 3 * n - 50) for n in range(num_fake)] + [
        (1, 3 * n - 50) for n in range(num_real)
    ]


def test_split_sizes_match_known_values():
    assert compute_split_sizes({0: 7, 1: 5}) == {0: (5, 2), 1: (4, 1)}
    assert compute_split_sizes({0: 1, 1: 1}) == {0: (1, 0), 1: (0, 1)}
    assert compute_split_sizes({0: 15, 1: 0}) == {0: (12, 3), 1: (0, 0)}


@given(label_counts)
def test_split_sizes_preserve_label_proportions(counts):
    sizes = compute_split_sizes(counts)
    total = sum(counts.values())
    train_total = total - (total + 4) // 5
    assert sum(train for train, _ in sizes.values()) == train_total
    for label, (train, test) in sizes.items():
        assert train + test == counts[label]
        assert abs(train * total - counts[label] * train_total) < max(total, 1)


@given(label_counts, st.integers(2, 10))
def test_fold_sizes_differ_by_at_most_one(counts, num_folds):
    sizes = np.array(list(compute_fold_sizes(counts, num_folds).values()))
    assert sizes.sum(axis=1).tolist() == list(counts.values())
    assert np.ptp(sizes, axis=1).max() <= 1
    assert np.ptp(sizes.sum(axis=0)) <= 1


@pytest.mark.parametrize("fake, real", [(0, 0), (0, 1), (3, 1), (40_000, 13_001)])
def test_assignments_match_computed_split_and_fold_sizes(frame, fake, real):
    df = frame(keys(fake, real), SCHEMA)
    counts = {0: fake, 1: real}
    assigned_pdf = stratified_folds(stratified_split(df)).toPandas()
    for label in counts:
        label_pdf = assigned_pdf[assigned_pdf.label == label]
        split_counts, fold_counts = Counter(label_pdf.split), Counter(label_pdf.fold)
        assert (split_counts["train"], split_counts["test"]) == compute_split_sizes(
            counts
        )[label]
        assert [fold_counts[fold] for fold in range(5)] == compute_fold_sizes(counts)[
            label
        ]


@pytest.mark.parametrize("divide", [shuffle_rows, stratified_split, stratified_folds])
def test_assignment_depends_only_on_seed(frame, divide):
    rows = keys(600, 400)
    result = sorted(divide(frame(rows, SCHEMA)).collect())
    assert sorted(divide(frame(rows[::-1], SCHEMA).repartition(7)).collect()) == result
    assert sorted(divide(frame(rows, SCHEMA), seed=7).collect()) != result

    labels, doc_ids, assignments = zip(*result)
    assignment_codes = np.unique(assignments, return_inverse=True)[1]
    for key_values in (labels, doc_ids):
        assert abs(np.corrcoef(key_values, assignment_codes)[0, 1]) < 4 / math.sqrt(
            len(rows)
        )


def test_shuffle_assigns_unique_consecutive_row_numbers(frame):
    shuffled_pdf = shuffle_rows(frame(keys(30_000, 20_000), SCHEMA)).toPandas()
    assert sorted(shuffled_pdf.row_no) == list(range(50_000))


def test_split_supports_custom_key_and_multiclass_labels(frame):
    df = frame([(n % 3, f"id-{n}") for n in range(30)], "label int, name string")
    rows = stratified_split(df, key=["name"], test_share=0.3).collect()
    assert Counter(row.label for row in rows if row.split == "test") == {
        0: 3,
        1: 3,
        2: 3,
    }


def test_split_rejects_null_labels(frame):
    with pytest.raises(ValueError, match="without a label"):
        stratified_split(frame([(None, 1), (0, 2)], SCHEMA))
