"""Test exact deduplication against a pure-Python reference, including forced hash collisions."""

import re

import pytest
from pyspark.sql import functions as F

from newsgauge.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm import corpora

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\t\r\nb",
    "a\x0bb",
    " a b",
    "\na b",
    "a b ",
    "a\xa0b",
    "A b",
    " ",
]
ROWS = [
    *enumerate(
        (corpora.EDGE_CASE_TEXTS + WHITESPACE_VARIANTS) * 2 + ["a hot text"] * 500
    ),
    *[
        (3, "one"),
        (None, "one"),
        (None, "no id"),
        (None, "no  id"),
        (3, "same id, other text"),
    ],
]
HASH_FUNCTIONS = {"sha256": sha256, "colliding": lambda content: F.length(content) % 2}


def content(text):
    return re.sub(r"[ \t-\r]+", " ", text or "")


def expected_rows():
    ids_by_content = {}
    for doc_id, text in ROWS:
        ids_by_content.setdefault(content(text), []).append(doc_id)
    for text, ids in ids_by_content.items():
        canonical_id = min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, text)
            for doc_id in ids
        )


@pytest.mark.parametrize("digest", HASH_FUNCTIONS)
def test_maps_each_row_to_lowest_id_in_duplicate_group(documents, digest, plan):
    result = find_exact_duplicates(documents(ROWS[::-1]), digest=HASH_FUNCTIONS[digest])
    expected = [row[:4] for row in expected_rows()]
    assert corpora.sort_rows(
        [row[:4] for row in result.collect()]
    ) == corpora.sort_rows(expected)
    assert "Python" not in plan(result)


@pytest.mark.parametrize("digest", HASH_FUNCTIONS)
def test_keeps_one_unmodified_row_per_duplicate_group(
    documents, digest, configure, plan
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = documents(ROWS)
    deduped_df = drop_exact_duplicates(docs, digest=HASH_FUNCTIONS[digest])
    assert len(re.findall("Exchange hashpartitioning.*member", plan(deduped_df))) == 2
    rows = deduped_df.collect()
    assert deduped_df.columns == docs.columns and set(rows) <= set(docs.collect())
    expected = {(canonical_id, text) for _, canonical_id, _, _, text in expected_rows()}
    actual = [(row.doc_id, content(row.text)) for row in rows]
    assert corpora.sort_rows(actual) == corpora.sort_rows(expected)


def test_empty_input_returns_no_rows(documents):
    assert find_exact_duplicates(documents([])).count() == 0
    assert drop_exact_duplicates(documents([])).count() == 0
