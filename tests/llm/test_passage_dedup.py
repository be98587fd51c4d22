"""Test chaining against a quadratic search and passage removal against all 50-word windows."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsgauge.llm import frames, passage_dedup, seed_join
from newsgauge.llm.chaining import (
    Match,
    align_chain,
    compute_chain_scores,
    edit_distance,
    find_chains,
)
from newsgauge.llm.packets import BatchedShuffle
from newsgauge.llm.passage_dedup import find_repeated_passages, remove_repeated_passages
from tests.llm import corpora


def make_unique_words(count, prefix):
    return [f"{prefix}x{i}" for i in range(count)]


def apply_edits(words, interval, edit_type):
    """Replace, drop or add one word after each run of ``interval - 1`` words, except the last run."""
    result, remaining = [], list(words)
    while len(remaining) >= 2 * interval - 1:
        result += remaining[: interval - 1] + (
            [] if edit_type == "drop" else [f"new{remaining[0]}"]
        )
        remaining = remaining[interval - (edit_type == "add") :]
    return result + remaining


def collect_spans(documents, texts):
    spans_df = find_repeated_passages(documents(enumerate(map(" ".join, texts))))
    return sorted(row[:4] for row in spans_df.collect())


def brute_force_chain_scores(matches, bonus, gap_cost):
    scores = []
    for match in matches:
        gains = (
            score
            - gap_cost * (match.start - prev.end + match.source_start - prev.source_end)
            for prev, score in zip(matches, scores)
            if prev.end <= match.start and prev.source_end <= match.source_start
        )
        scores.append(match.length + bonus + max([0, *gains]))
    return scores


@pytest.mark.parametrize("seed", range(20))
def test_fenwick_tree_chaining_matches_brute_force(seed):
    rng = random.Random(seed)
    random_matches = (
        Match(rng.randrange(150), rng.randrange(150), rng.randint(1, 9))
        for _ in range(60)
    )
    matches = sorted(random_matches)
    assert compute_chain_scores(matches, 8, 0.25)[0] == brute_force_chain_scores(
        matches, 8, 0.25
    )

    chains = list(find_chains(matches, 8, 0.25, max_gap=20))
    assert sorted(match for chain in chains for match in chain) == matches
    for chain in chains:
        for earlier, later in zip(chain, chain[1:]):
            assert 0 <= later.start - earlier.end <= 20
            assert 0 <= later.source_start - earlier.source_end <= 20


def test_edit_distance_and_chain_alignment_examples():
    assert edit_distance(list("kitten"), list("sitting")) == 3
    assert edit_distance([], list("ab")) == edit_distance(list("aaaa"), list("aa")) == 2
    words = list("12abcXefghijmnopqrs34")
    source = list("abcdefghijklmnopqrs")
    chain = [Match(7, 5, 2), Match(10, 0, 1), Match(14, 14, 2)]
    assert list(align_chain(chain, words, source, max_edits=6)) == [(2, 19, 3)]


def test_batched_shuffle_routes_entries_with_bounded_fan_out(spark):
    shuffle = BatchedShuffle(
        {"value": np.int64}, lambda entries: entries["value"] % 50, 50, fan_out=4
    )

    def pack_batches(batches):
        for batch in batches:
            for sender_id in batch["id"].to_pylist():
                packets = shuffle.pack(
                    {"value": np.arange(200) + 200 * sender_id}, sender_id
                )
                assert len(packets) <= 4
                yield packets

    def unpack_group(packets):
        values = sorted(shuffle.unpack(packets)["value"])
        return pa.table({"address": packets["station"][:1], "values": [values]})

    grouped = shuffle.deliver(spark.range(30).mapInArrow(pack_batches, shuffle.schema))
    actual = grouped.applyInArrow(
        unpack_group, "address long, values array<long>"
    ).collect()
    assert sorted(actual) == [
        (address, list(range(address, 6000, 50))) for address in range(50)
    ]


def test_finds_all_repeated_windows_without_false_positives(documents, monkeypatch):
    monkeypatch.setattr(seed_join, "_BLOCK_BYTES", 20_000)
    rng, texts = random.Random(0), []
    passages = [corpora.words(size, size) for size in (20, 49, 50, 51, 80, 400, 3000)]
    for doc_id in range(120):
        words = make_unique_words(rng.choice([0, 30]), doc_id)
        for i, passage in enumerate(rng.sample(passages, rng.randint(0, 3))):
            words += passage + make_unique_words(rng.choice([12, 100]), f"{doc_id}p{i}")
        texts.append(words)

    first_doc_by_window, expected = {}, set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                expected.update((doc_id, pos) for pos in range(start, start + 50))
    actual = find_repeated_passages(
        documents(enumerate(map(" ".join, texts)))
    ).collect()
    assert {
        (row.doc_id, pos) for row in actual for pos in range(row.start, row.end)
    } == expected
    assert all(row.source_id < row.doc_id and row.identity == 1 for row in actual)


def test_removes_edited_copies_and_keeps_passages_split_across_sources(
    documents, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    passage = make_unique_words(120, "w")
    split_passage = make_unique_words(70, "p")
    edited = (
        passage[:5] + ["changed"] + passage[6:50] + ["two", "more"] + passage[50:90]
    )
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        " ".join(passage),
        "Before\té  " + "\n".join(edited + passage[91:]) + " \n after\n",
        " ".join(split_passage[:45]),
        " ".join(split_passage[25:]),
        " ".join(split_passage),
    ]
    rows = [*enumerate(texts), (11, texts[11]), (None, texts[10]), (20, texts[9])]
    cleaned_df = remove_repeated_passages(
        documents(rows).withColumn("passages", F.lit(0))
    )
    output_columns = ["text", "removed_words", "passages"]
    assert cleaned_df.columns == [
        "doc_id",
        *corpora.CONFLICTING_COLUMN_NAMES,
        *output_columns,
    ]

    actual = cleaned_df.select("doc_id", *output_columns).collect()
    expected_changes = {11: ("Before\té  after\n", 121), 20: ("", 9000)}
    expected = [
        (doc_id, *expected_changes.get(doc_id, (text, 0))) for doc_id, text in rows
    ]
    assert corpora.sort_rows([row[:3] for row in actual]) == corpora.sort_rows(expected)
    passages = {row.doc_id: row.passages for row in actual}
    assert passages[11] == [(2, 123, 10, pytest.approx(1 - 4 / 121))]


def test_finds_full_span_of_passages_edited_every_8_to_12_words(documents):
    texts, expected = [], []
    for interval, size, edit_type in product(
        range(8, 13), (50, 59, 99), ("replace", "drop", "add")
    ):
        source_id = len(texts)
        source = make_unique_words(size, source_id)
        copy = apply_edits(source, interval, edit_type)
        texts += [
            source,
            make_unique_words(20, f"{source_id}a")
            + copy
            + make_unique_words(20, f"{source_id}b"),
        ]
        if len(copy) >= 50:
            expected.append((source_id + 1, 20, 20 + len(copy), source_id))
    assert collect_spans(documents, texts) == expected


def test_earlier_partial_match_does_not_mask_full_match(documents):
    texts, expected = [], []
    for (partial_size, size), _ in product(
        [(48, 52), (49, 51), (49, 55), (49, 50)], range(10)
    ):
        doc_id = len(texts)
        passage = make_unique_words(size, doc_id)
        texts += [
            passage[(size - partial_size) // 2 :][:partial_size],
            passage,
            passage,
        ]
        expected.append((doc_id + 2, 0, size, doc_id + 1))
    assert collect_spans(documents, texts) == expected


def test_finds_edited_copy_when_all_seeds_first_occur_in_other_documents(documents):
    texts, expected = [], []
    for edit_type in ("replace", "drop", "add"):
        left, right = make_unique_words(30, f"{edit_type}l"), make_unique_words(
            30, f"{edit_type}r"
        )
        # The decoys contain both ends of the passage at the right distance, but not its middle.
        decoys = [
            left[:20] + make_unique_words(21, f"{edit_type}{n}") + right[10:]
            for n in range(3)
        ]
        source = left + ["old"] * (edit_type != "add") + right
        copy = left + ["new"] * (edit_type != "drop") + right
        texts += [
            left,
            right,
            *(decoy[20:41] for decoy in decoys),
            *decoys,
            source,
            copy,
        ]
        expected.append((len(texts) - 1, 0, len(copy), len(texts) - 2))
    assert collect_spans(documents, texts) == expected


def test_finds_passages_from_thousands_of_sources_in_one_document(documents):
    sources = [" ".join(make_unique_words(100, n)) for n in range(4000)]
    result = find_repeated_passages(documents(enumerate([*sources, " ".join(sources)])))
    assert sorted(result.collect()) == [
        (4000, 100 * n, 100 * n + 100, n, 1) for n in range(4000)
    ]


def test_ignores_short_overlapping_phrases_from_many_sources(documents):
    passage = make_unique_words(55, "w")
    assert (
        collect_spans(
            documents, [*(passage[i : i + 7] for i in range(0, 49, 6)), passage]
        )
        == []
    )


def test_equal_length_alignments_resolve_to_smallest_source_id(documents):
    passage = make_unique_words(90, "w")
    assert collect_spans(documents, [passage[30:], passage[:60], passage]) == [
        (2, 0, 90, 0)
    ]


def test_finds_full_copy_of_text_with_repeated_lines(documents):
    lines = [make_unique_words(9, prefix) for prefix in "abc"]
    text = [word for line in random.Random(0).choices(lines, k=300) for word in line]
    assert collect_spans(documents, [text, text]) == [(1, 0, 2700, 0)]


def test_finds_all_repeated_windows_in_highly_repetitive_texts(documents):
    rng, texts = random.Random(2), []
    for group_id in range(30):
        pool = [
            make_unique_words(rng.choice([1, 2, 5, 8, 12, 30]), f"{group_id}p{n}")
            for n in range(4)
        ]
        for _ in range(8):
            parts = (rng.choice(pool) * rng.choice([1, 1, 2, 9, 40]) for _ in range(6))
            texts.append(
                [word for part in parts for word in part[: rng.randint(20, 130)]]
            )

    first_doc_by_window, expected = {}, set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                expected.update((doc_id, pos) for pos in range(start, start + 50))
    actual = {
        (row[0], pos)
        for row in collect_spans(documents, texts)
        for pos in range(*row[1:3])
    }
    assert len(expected) > 10_000 and sorted(expected - actual) == []


@pytest.fixture
def chain_counts(monkeypatch):
    counts, original_align = [], passage_dedup._align

    def spy_align(chains, *args):
        counts.append(chains.count())
        return original_align(chains, *args)

    monkeypatch.setattr(passage_dedup, "_align", spy_align)
    return counts


def test_single_word_runs_match_fully_with_bounded_chain_count(documents, chain_counts):
    keyword_stuffed = ["buy"] * 5000
    keyword_stuffed[100::100] = make_unique_words(49, "w")
    texts = [["buy"] * 9, ["buy"] * 50, ["buy"] * 3000, keyword_stuffed]
    assert [row[:3] for row in collect_spans(documents, texts)] == [
        (2, 0, 3000),
        (3, 0, 5000),
    ]
    assert sum(chain_counts) < 4000


def test_chain_count_is_linear_in_documents_sharing_boilerplate(
    documents, chain_counts
):
    left = make_unique_words(30, "l")
    right = make_unique_words(30, "r")
    texts = [left, right, *([*left, f"name{n}", *right] for n in range(1000))]
    assert collect_spans(documents, texts) == [
        (doc_id, 0, 61, 2) for doc_id in range(3, 1002)
    ]
    assert sum(chain_counts) <= 3 * len(texts)


def local_alignment(words, source):
    """Return the word positions of the best Smith-Waterman alignment, or an empty range if under 50."""
    prev_row = [(0, 0)] * (len(source) + 1)
    best = (0, 0, 0)
    for end, word in enumerate(words, start=1):
        row = [(0, end)]
        for j, source_word in enumerate(source):
            moves = (
                (prev_row[j], 1 if word == source_word else -2),
                (prev_row[j + 1], -2),
                (row[-1], -2),
            )
            row.append(
                max(
                    (0, end), *((score + gain, start) for (score, start), gain in moves)
                )
            )
        prev_row, best = row, max(best, (*max(row), end))
    return range(*best[1:]) if best[2] - best[1] >= 50 else range(0)


def test_randomly_edited_passages_agree_with_smith_waterman(documents):
    rng, texts, expected = random.Random(1), [], set()
    for edit_rate, size, _ in product(
        (0.02, 0.05, 0.1, 0.15), (45, 60, 120, 200), range(6)
    ):
        source_id, copy = len(texts), []
        source = corpora.words(size, source_id)
        for i, word in enumerate(source):
            edits = [], [f"new{i}"], [word, f"new{i}"]
            copy += rng.choice(edits) if rng.random() < edit_rate else [word]
        texts += [
            source,
            corpora.words(30, f"{source_id}a")
            + copy
            + corpora.words(30, f"{source_id}b"),
        ]
        expected.update(
            (source_id + 1, pos) for pos in local_alignment(texts[-1], source)
        )
    actual = {
        (row[0], pos)
        for row in collect_spans(documents, texts)
        for pos in range(*row[1:3])
    }
    recall, precision = (
        len(actual & expected) / len(positions) for positions in (expected, actual)
    )
    print(f"recall {recall:.4f}, precision {precision:.4f}")
    assert recall > 0.97 and precision > 0.99


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).count() == 0
