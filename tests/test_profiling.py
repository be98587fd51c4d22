"""Tests for the profiling operators, using small tables with hand-computed expected values."""

import math

import pytest

from newsgauge.operators import profiling
from newsgauge.operators.corpus import union_sources


@pytest.fixture
def lengths(frame):
    rows = [(0, 1), (0, 2), (0, 4), (0, 9), (1, 5), (1, 5), (2, 0)]
    return profiling.count_by_length(frame(rows, "label int, text_len int"))


def test_sources_are_unioned_by_column_name(frame):
    fake_df = frame([("a", "x.example")] * 2, "title string, site string")
    real_df = frame([("today", "b")], "published string, title string")
    combined_df = union_sources(fake_df, real_df)
    assert combined_df.columns == ["label", "title", "site", "published"]
    assert combined_df.collect() == [(0, "a", "x.example", None)] * 2 + [
        (1, "b", None, "today")
    ]
    assert profiling.compute_class_balance(combined_df).collect() == [(2, 1, 3)]
    assert profiling.compute_class_balance(combined_df.limit(0)).collect() == [
        (0, 0, 0)
    ]


def test_nulls_and_missing_value_markers_are_counted_separately(frame):
    rows = [
        (None, 1.0),
        ("", math.nan),
        ("NA", None),
        (" NA", 0.0),
        ("na", 0.0),
        (" ", 0.0),
    ]
    profile_df = profiling.null_profile(frame(rows, "`sub.title` string, score double"))
    assert profile_df.collect() == [("sub.title", 6, 1, 2), ("score", 6, 2, 0)]


def test_length_stats_interpolate_quantiles_and_round_half_to_even(lengths):
    assert sorted(profiling.compute_length_stats(lengths).collect()) == [
        (0, 4, 4.0, 3.6, 1, 1.8, 3.0, 5.2, 9),
        (1, 2, 5.0, 0.0, 5, 5.0, 5.0, 5.0, 5),
        (2, 1, 0.0, None, 0, 0.0, 0.0, 0.0, 0),
    ]


def test_histogram_includes_empty_bins_and_widens_zero_width_range(lengths):
    assert sorted(profiling.compute_length_histogram(lengths, bins=4).collect())[
        :8
    ] == [
        (0, 0, 1, 3, 2),
        (0, 1, 3, 5, 1),
        (0, 2, 5, 7, 0),
        (0, 3, 7, 9, 1),
        (1, 0, 4.5, 4.75, 0),
        (1, 1, 4.75, 5, 0),
        (1, 2, 5, 5.25, 2),
        (1, 3, 5.25, 5.5, 0),
    ]
