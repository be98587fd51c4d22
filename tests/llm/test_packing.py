"""Test Hilbert keys, word-level tokenization and lossless sequence packing."""

import itertools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsgauge.llm.hilbert import HilbertOrdering, hilbert_index
from newsgauge.llm.packing import assemble_sequences, pack_documents
from newsgauge.llm.queries import PACKING_TOKENIZER, tokenizer_file
from newsgauge.llm.token_ids import WordwiseEncoder
from tests.llm import corpora

FRAGMENTS = [
    *" \n\t\xa0\x85\x1c\u2003\x00aZ7.'é…",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = (
    [corpora.prose(3 + 7 * n, n) for n in range(40)]
    + corpora.EDGE_CASE_TEXTS
    + ["a copy"] * 30
)
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id")]
SEQUENCE_LENGTH = 64


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return WordwiseEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def pack(docs):
    return pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), sequence_length=SEQUENCE_LENGTH
    )


@pytest.fixture(scope="module")
def pieces(documents):
    return pack(documents(ROWS))


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def test_hilbert_ordering_clusters_texts_by_language():
    langs = np.array(["en", "de"] * 100)
    ordering = HilbertOrdering()
    texts = pa.array([corpora.prose(300, n, lang) for n, lang in enumerate(langs)])
    ordered_langs = langs[np.argsort(ordering.keys(texts, ordering.projection()))]
    assert np.mean(ordered_langs[1:] == ordered_langs[:-1]) > 0.85


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_wordwise_encoding_matches_full_text_encoding(encoders, texts):
    wordwise_encoder, reference_tokenizer = encoders
    ids, offsets = wordwise_encoder.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_sequences_contain_every_document_once_in_hilbert_order(pieces):
    rows = sorted(pieces.collect(), key=lambda row: (row.sequence_id, row.offset))
    assert [row.curve_key for row in rows] == sorted(row.curve_key for row in rows)
    restored, position = [], 0
    for row in rows:
        if row.start == 0:
            restored.append((row.doc_id, row.doc_tokens, []))
        assert (row.sequence_id, row.offset) == divmod(position, SEQUENCE_LENGTH)
        assert (
            row.start == len(restored[-1][2])
            and 0 < row.length <= SEQUENCE_LENGTH - row.offset
        )
        restored[-1][2].extend(np.frombuffer(row.ids, "<u4", row.length).tolist())
        position += row.length

    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    expected = (
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
        for n, text in ROWS
    )
    assert corpora.sort_rows(restored) == corpora.sort_rows(
        [(n, len(ids), ids) for n, ids in expected]
    )

    sequences = sorted(
        assemble_sequences(pieces, sequence_length=SEQUENCE_LENGTH).collect()
    )
    padding = bytes(4 * (-position % SEQUENCE_LENGTH))
    assert (
        b"".join(row.ids for row in sequences)
        == b"".join(row.ids for row in rows) + padding
    )


def test_packing_is_independent_of_partitioning(documents, pieces, configure):
    expected = corpora.sort_rows(pieces.collect())
    configure("spark.sql.shuffle.partitions", 11)
    assert corpora.sort_rows(pack(documents(ROWS[::-1])).collect()) == expected


def test_partition_sizes_stay_close_to_max_partition_bytes(documents, configure):
    configure("spark.sql.files.maxPartitionBytes", 40_000)
    texts = [corpora.prose(5, n) for n in range(2000)] + [
        corpora.prose(300, "hot", "de")
    ] * 200
    pieces = pack(documents(enumerate(texts)))
    partition_sizes = (
        pieces.groupBy(F.spark_partition_id()).agg(F.sum(F.length("ids"))).collect()
    )
    assert (
        len(partition_sizes) > 15 and max(size for _, size in partition_sizes) < 50_000
    )


def test_empty_input_returns_no_rows(documents):
    assert pack(documents([])).count() == 0
