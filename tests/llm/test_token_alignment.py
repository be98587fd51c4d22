"""Test token alignment against the library tokenizers and a brute-force byte range comparison."""

import hashlib
import os
import struct
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from newsgauge.llm import queries, token_alignment
from newsgauge.llm.token_alignment import (
    OUTPUT_TYPES,
    align_tokens,
    count_links,
    score_links,
)
from tests.llm import corpora

TOKENIZER_FILES = [
    queries.tokenizer_file(name)
    for name in (queries.PACKING_TOKENIZER, queries.PIECE_MODEL)
]
A = Tokenizer.from_file(TOKENIZER_FILES[0])
B = SentencePieceProcessor(model_file=TOKENIZER_FILES[1])
A.encode_special_tokens = True

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "the",
    "'s",
    "é",
    "日本",
    "\U0001f525",
    "12",
    ".",
    "\xa0",
    "<s>",
]
FRAGMENTS += ["<|endoftext|>", "<0x41>", "\x00", "ing", "\u3000", "\x1f"]


def piece_bytes(one):
    piece = B.id_to_piece(one)
    return (
        bytes([int(piece[1:-1], 16)])
        if B.is_byte(one)
        else piece.replace("▁", " ").encode()
    )


def compress_pairs(pairs):
    return pa.compress(
        b"".join(struct.pack("<ii", *pair) for pair in pairs), "zstd", asbytes=True
    )


def reference_alignment(text):
    a_ids, b_ids = A.encode(f" {text}", add_special_tokens=False).ids, B.encode(
        text or ""
    )
    if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
        a_ids = b_ids = []
    token_sizes = [len(A.id_to_token(a_id)) for a_id in a_ids], [
        len(piece_bytes(b_id)) for b_id in b_ids
    ]
    byte_to_token = (
        [i for i, size in enumerate(sizes) for _ in range(size)]
        for sizes in token_sizes
    )
    overlaps = sorted(set(zip(*byte_to_token, strict=True)))
    a_ends, b_ends = (list(accumulate(sizes)) for sizes in token_sizes)
    group_ends = [(i, j) for i, j in overlaps if a_ends[i] == b_ends[j]]
    groups = (
        ",".join(map(str, a_ids[i0 + 1 : i + 1]))
        + "|"
        + ",".join(map(str, b_ids[j0 + 1 : j + 1]))
        for (i0, j0), (i, j) in zip([(-1, -1), *group_ends], group_ends)
    )
    links = compress_pairs((a_ids[i], b_ids[j]) for i, j in group_ends)
    counts = (
        len(a_ids),
        len(b_ids),
        len(group_ends),
        len(set(a_ends) & set(b_ends)),
        len(overlaps),
    )
    return *counts, a_ids, b_ids, overlaps, group_ends, ";".join(groups), links


def assert_matches_reference_alignment(documents, rows):
    result = align_tokens(
        documents(rows), *TOKENIZER_FILES, list(OUTPUT_TYPES)
    ).collect()
    actual = [
        [*row[:8], *([*map(tuple, pairs)] for pairs in row[8:10]), *row[10:]]
        for row in result
    ]
    expected = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    assert corpora.sort_rows(actual) == corpora.sort_rows(expected)


@pytest.fixture(params=["broadcast", "joined"])
def either_lookup(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(token_alignment, "MAX_BROADCAST_ROWS", 1)


def test_aligns_edge_case_duplicate_and_long_texts(documents):
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "a ▁ mark",
        " lead and trail ",
        corpora.prose(100_000, 0, "de"),
    ]
    assert_matches_reference_alignment(
        documents, [*enumerate(texts), (3, texts[3]), (None, "no id")]
    )


@settings(max_examples=4, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=60, max_size=80
    )
)
def test_aligns_mixed_whitespace_scripts_and_special_tokens(documents, texts):
    assert_matches_reference_alignment(documents, list(enumerate(texts)))


def test_alignment_is_symmetric_in_tokenizer_order(documents):
    docs = documents([(0, corpora.prose(50, 1))])
    forward, swapped = (
        align_tokens(docs, *files).first()
        for files in (TOKENIZER_FILES, TOKENIZER_FILES[::-1])
    )
    assert (forward.a_ids, forward.b_ids) == (swapped.b_ids, swapped.a_ids)
    assert [tuple(end) for end in forward.group_ends] == [
        end[::-1] for end in swapped.group_ends
    ]


def test_tied_pairs_all_rank_best_and_unseen_pairs_score_zero(documents, either_lookup):
    def make_links_df(*pair_lists):
        rows = (
            (doc_id, compress_pairs(pairs), len(pairs))
            for doc_id, pairs in enumerate(pair_lists)
        )
        return documents(rows, "doc_id long, links binary, n_links long")

    counts_df = count_links(
        make_links_df([(1, 7), (1, 7), (2, 7)], [(2, 7), (3, 7), (1, 8)], [])
    )
    expected = [(1, 7, 2, True), (1, 8, 1, True), (2, 7, 2, True), (3, 7, 1, False)]
    assert sorted(counts_df.collect()) == expected
    links_df = make_links_df([(1, 7), (2, 7), (3, 7), (9, 9)], []).withColumn(
        "n_best", F.lit("old")
    )
    scored_df = score_links(links_df, counts_df).select("doc_id", "n_best", "count_sum")
    assert sorted(scored_df.collect()) == [(0, 2, 5), (1, 0, 0)]


def test_inputs_without_rows_or_tokens_have_no_links(documents):
    for rows in ([], [(0, None), (1, "")]):
        aligned_df = align_tokens(documents(rows), *TOKENIZER_FILES, ["links"])
        scored_df = score_links(aligned_df, count_links(aligned_df))
        assert sorted(scored_df.drop("links").collect()) == [
            (doc_id, *[0] * 7) for doc_id, _ in rows
        ]


def test_query_scores_links_with_corpus_wide_counts(spark, either_lookup):
    data_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    alignments = {doc["doc_id"]: reference_alignment(doc["text"]) for doc in docs}
    links = {
        n: [(a[i], b[j]) for i, j in ends]
        for n, (*_, a, b, _, ends, _, _) in alignments.items()
    }
    counts = Counter(pair for doc_links in links.values() for pair in doc_links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    expected = []
    for doc_id, (
        n_a,
        n_b,
        n_groups,
        _,
        n_overlaps,
        *_,
        groups,
        _,
    ) in alignments.items():
        doc_links = links[doc_id]
        scores = sum(counts[pair] == max_counts[pair[1]] for pair in doc_links), sum(
            map(counts.get, doc_links)
        )
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        expected.append(
            (doc_id, n_a, n_b, n_groups, len(doc_links), *scores, digest, n_overlaps)
        )
    assert sorted(queries.aligned_tokens(spark, str(data_dir)).collect()) == sorted(
        expected
    )
