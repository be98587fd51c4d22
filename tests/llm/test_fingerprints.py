"""Test phrase parsing against a symbol-by-symbol reference, and check fingerprint properties."""

import random
import tracemalloc
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsgauge.llm.fingerprints import Fingerprinter, find_phrases
from tests.llm import corpora

PAIRS_SCHEMA = "doc_id long, text string, other string"


def mix_hash(value):
    value %= 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def deterministic_coin_toss(colours):
    new_colours = []
    for previous, current in pairwise([colours[0] ^ 1, *colours]):
        bit = next(bit for bit in range(64) if (previous ^ current) >> bit & 1)
        new_colours.append(2 * bit + (current >> bit & 1))
    return new_colours


def reference_phrases(text):
    """Return a (level, start, end, hash) tuple for every phrase in the text."""
    level = [(i, i + 1, ord(character) + 1) for i, character in enumerate(text or "")]
    levels = [level]
    while len(level) > (len(levels) > 1):
        runs = [list(run) for _, run in groupby(level, lambda phrase: phrase[2])]
        run_hashes = [
            (run[0][2] + (len(run) - 1) * 0x9E3779B97F4A7C15) % 2**64 for run in runs
        ]
        colours = run_hashes
        for _ in range(4):
            colours = deterministic_coin_toss(colours)
        assert max(colours) < 6 and all(
            left != right for left, right in pairwise(colours)
        )
        interior = range(2, len(runs) - 1)
        local_maxima = [
            i for i in interior if colours[i] == max(colours[i - 1 : i + 2])
        ]
        level = []
        for start, end in pairwise([0, *local_maxima, len(runs)]):
            children = enumerate(run_hashes[start:end], start=1)
            phrase_hash = mix_hash(
                sum(child * (mix_hash(pos) | 1) for pos, child in children)
            )
            level.append((runs[start][0][0], runs[end - 1][-1][1], phrase_hash))
        levels.append(level)
    return [
        (level_index, *phrase)
        for level_index, level in enumerate(levels)
        for phrase in level
    ]


def reference_fingerprints(text, min_level=2):
    phrases = reference_phrases(text)
    root = phrases[-1][3] if phrases else 0
    return root, {root >> 32} | {
        phrase[3] >> 32 for phrase in phrases if phrase[0] >= min_level
    }


def likeness(documents, pairs, fingerprinter=Fingerprinter()):
    docs = documents([(n, *pair) for n, pair in enumerate(pairs)], PAIRS_SCHEMA)
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("text"), fingerprinter.fingerprint("other")
    )
    return [row[1] for row in sorted(docs.select("doc_id", similarity).collect())]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("ab é", k=size)) for size in range(1, 60)]
    return [
        *corpora.EDGE_CASE_TEXTS,
        *random_texts,
        "ab" * 500,
        corpora.prose(2000, 0, "de"),
    ]


def test_phrases_match_reference(documents, texts):
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    actual = find_phrases(documents(rows), min_level=0).collect()
    expected = [
        (doc_id, *phrase) for doc_id, text in rows for phrase in reference_phrases(text)
    ]
    actual_unsigned = [(*row[:4], row.name % 2**64) for row in actual]
    assert corpora.sort_rows(actual_unsigned) == corpora.sort_rows(expected)


def test_fingerprint_contains_root_and_smallest_hashes(documents, texts):
    result = documents(enumerate(texts)).select(
        "doc_id", Fingerprinter().fingerprint("text")
    )
    for (_, fingerprint), text in zip(sorted(result.collect()), texts, strict=True):
        root, hashes = reference_fingerprints(text)
        sketch = b"".join(
            phrase_hash.to_bytes(4, "big") for phrase_hash in sorted(hashes)[:64]
        )
        assert fingerprint == root.to_bytes(8, "big") + sketch


@pytest.mark.parametrize("block", [1, 2, 7, 100])
def test_hashes_are_independent_of_block_size(documents, texts, block):
    rng = random.Random(block)
    runs = "".join(
        rng.choice(["a", "b", "ab", "é "]) * rng.randint(1, 40) for _ in range(150)
    )
    texts = [text for text in texts if len(text or "") <= 2000 * block] + [
        runs,
        "x" * 999 + "y",
    ]
    fingerprinter = Fingerprinter(size=10**6, min_level=1, block=block)
    result = documents(enumerate(texts)).select(
        "doc_id", fingerprinter.fingerprint("text")
    )
    for (_, fingerprint), text in zip(sorted(result.collect()), texts, strict=True):
        root, hashes = reference_fingerprints(text, min_level=1)
        full_sketch = b"".join(
            phrase_hash.to_bytes(4, "big") for phrase_hash in sorted(hashes)
        )
        assert fingerprint == root.to_bytes(8, "big") + full_sketch


def test_peak_memory_is_bounded_for_long_text():
    text = corpora.prose(20_000, 5) * 40 + "x" * 3_000_000
    tracemalloc.start()
    try:
        Fingerprinter()._sketch(pa.array([text]))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4 * len(text)


def test_interior_phrases_of_substring_are_shift_invariant(documents):
    passage = corpora.prose(1500, "shared")
    prefixes = [corpora.prose(300, n)[: 97 * n] for n in range(12)]
    rows = [
        (n, prefix + passage + corpora.prose(n, "tail"))
        for n, prefix in enumerate(prefixes)
    ]
    phrases = find_phrases(documents(rows), min_level=1).filter("level <= 4").collect()
    interior = [set() for _ in prefixes]
    for doc_id, level, start, end, phrase_hash in phrases:
        start = start - len(prefixes[doc_id])
        end = end - len(prefixes[doc_id])
        margin = 5 * 3**level
        if margin <= start and end <= len(passage) - margin:
            interior[doc_id].add((level, start, end, phrase_hash))
    assert len(interior[0]) > 4000 and all(
        doc_phrases == interior[0] for doc_phrases in interior
    )


def test_similarity_matches_bottom_k_jaccard_estimate(documents):
    pairs = [
        (corpora.prose(n, 1), corpora.prose(2 * n, 1)[3:]) for n in (1, 5, 20, 200)
    ]
    pairs += [(None, ""), ("", "a"), ("a", "b"), ("ab", "ba"), ("x" * 999, "x" * 1000)]
    hash_sets = [[reference_fingerprints(text)[1] for text in pair] for pair in pairs]
    for size in (8, 10_000):
        bottom_k = [set(sorted(left | right)[:size]) for left, right in hash_sets]
        expected = [
            len(s.intersection(*pair)) / len(s) for s, pair in zip(bottom_k, hash_sets)
        ]
        assert likeness(documents, pairs, Fingerprinter(size)) == pytest.approx(
            expected
        )


def test_similarity_is_high_for_edited_texts_and_low_for_unrelated_texts(documents):
    originals = [corpora.prose(size, size) for size in (100, 400, 3000, 200_000)]
    unrelated = [
        corpora.prose(len(text) // 6, f"other{len(text)}") for text in originals
    ]
    rotated = [
        text[len(text) // 2 :] + " " + text[: len(text) // 2] for text in originals
    ]
    assert min(likeness(documents, zip(originals, rotated))) > 0.7
    assert max(likeness(documents, list(zip(originals, unrelated))[:3])) < 0.3


def test_edit_at_any_position_changes_fingerprint(documents):
    text = corpora.prose(5000, 3)
    edited_texts = [text[:i] + "#" + text[i + 1 :] for i in range(0, len(text), 300)]
    docs = documents(enumerate([text, text, text + " ", *edited_texts]))
    fingerprints = docs.select(Fingerprinter().fingerprint("text").alias("print"))
    assert (
        fingerprints.agg(F.count_distinct("print")).first()[0] == len(edited_texts) + 2
    )


def test_empty_input_returns_no_rows(documents):
    assert find_phrases(documents([])).collect() == []
    assert likeness(documents, []) == []
