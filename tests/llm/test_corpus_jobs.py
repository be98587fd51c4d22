"""Test the built-in corpus jobs on the sample tables and the pipeline on synthetic cases."""

import os
import re
import subprocess
import sys
import zlib
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from newsgauge.llm import queries, queries_sql
from newsgauge.llm.secret_scan import MASK
from tests.comparison import assert_same_rows, run_sql
from tests.llm import corpora
from tests.llm.test_near_dedup import brute_force_dedup


@pytest.fixture(scope="module")
def samples():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


def column(data_dir, table_name, key_column, value_column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key_column].to_pylist(), table[value_column].to_pylist()))


@pytest.fixture(scope="module")
def small():
    """Return the smallest sample directory and its texts, keyed and sorted by doc_id."""
    sample_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))
    return sample_dir, dict(
        sorted(column(sample_dir, "documents", "doc_id", "text").items())
    )


def test_secret_findings_masks_only_token_values(spark, samples):
    texts = column(samples, "documents", "doc_id", "text")
    rows = queries.secret_findings(spark, samples).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.secrets for row in rows
    )
    for row in rows:
        assert row.text == re.sub(
            r'(?<=token = ")[0-9a-f]{40}', MASK, texts[row.doc_id]
        )


def test_packed_pieces_match_document_token_ids(spark, small):
    sample_dir, texts = small
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in zip(texts, encodings)
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        expected_ids = np.array(
            token_ids[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)


def test_near_duplicates_match_brute_force(spark, small):
    sample_dir, texts = small
    ids = list(texts)
    reference = brute_force_dedup(list(texts.values()), 3, Fraction(85, 100))
    expected = [
        (ids[n], size, ids[component], kept) for n, size, component, kept in reference
    ]
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == expected


def test_piece_ids_match_sentencepiece(spark, small):
    sample_dir, texts = small
    reference = SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )
    actual = {
        row.doc_id: row.ids for row in queries.piece_ids(spark, sample_dir).collect()
    }
    assert actual == {doc_id: reference.encode(text) for doc_id, text in texts.items()}


def test_repeated_passages_removes_windows_seen_in_earlier_documents(spark, small):
    sample_dir, texts = small
    rows = sorted(queries.repeated_passages(spark, sample_dir).collect())
    first_seen = {}
    assert [row.doc_id for row in rows] == list(texts) and any(
        row.passages for row in rows
    )
    for row in rows:
        words = corpora.split_words(texts[row.doc_id])
        removed = {
            i for passage in row.passages for i in range(passage.start, passage.end)
        }
        assert corpora.split_words(row.text) == [
            w for i, w in enumerate(words) if i not in removed
        ]
        for i in range(len(words) - 49):
            if first_seen.setdefault(tuple(words[i : i + 50]), row.doc_id) < row.doc_id:
                assert removed.issuperset(range(i, i + 50))


def test_exact_duplicates_match_reference_sql(spark, data_dir):
    expected = run_sql(queries_sql.EXACT_DUPLICATES, data_dir)
    assert_same_rows(queries.exact_duplicates(spark, data_dir), expected)


def test_url_verdicts_use_matching_rule_or_fall_back_to_reputation(spark, samples):
    rows = queries.url_verdicts(spark, samples).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        column(samples, "pages", "page_id", "url")
    )
    rule_verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    for row in rows:
        reputation_verdict = "block" if row.bad_rate_bound > 0.5 else "allow"
        assert row.verdict == rule_verdicts.get(row.rule, reputation_verdict)


def test_line_quality_predicts_held_out_labels(spark, samples):
    labels = column(samples, "labels", "doc_id", "quality")
    rows = queries.line_quality_scores(spark, samples).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_divergence_verdicts_agree_with_quality_labels(spark, samples):
    labels = column(samples, "labels", "doc_id", "quality")
    rows = queries.divergence_verdicts(spark, samples).collect()
    bad, good = (
        [row.kept for row in rows if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.1


def test_shard_manifest_records_size_and_checksum_per_document(spark, data_dir):
    texts = column(data_dir, "documents", "doc_id", "text")
    rows = queries.document_shards(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        content = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        assert row.grown_shard in (row.shard, 8)


def test_shard_manifest_reads_from_shards_containing_full_documents(
    spark, frame, tmp_path
):
    rows = [(n, text, "en", "web", n) for n, text in enumerate(corpora.EDGE_CASE_TEXTS)]
    for name, input_rows in {"full": rows, "empty": []}.items():
        docs = frame(input_rows, queries.SCHEMAS["documents"])
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
    assert queries.document_shards(spark, str(tmp_path / "empty")).collect() == []

    manifest = queries.document_shards(spark, str(tmp_path / "full"))
    partition_dirs = {Path(file).parent.name for file in manifest.inputFiles()}
    assert partition_dirs == {f"shard={row.shard}" for row in manifest.collect()}
    assert (
        sorted(
            spark.read.parquet(*manifest.inputFiles()).select(docs.columns).collect()
        )
        == rows
    )


def test_pipeline_applies_every_stage(spark, frame, tmp_path):
    # Dummy password used only in this test.
    password = "9c1f7e2b4a6d8035ce"
    clean = [
        corpora.prose(300, n) + f" Counterrevolution{'ist' * n}" for n in range(12)
    ]
    secret_text = f"{corpora.prose(200, 'leak')} password={password} end."
    rejected = [
        corpora.junk(200, 0),
        clean[0].replace(" ", "  "),
        clean[1] + " Extra words.",
    ]
    texts = [*clean, secret_text, *rejected, *corpora.EDGE_CASE_TEXTS]
    rows = [(n, text, "en" if n else None, None, None) for n, text in enumerate(texts)]
    docs = frame(rows + rows[2:4], queries.SCHEMAS["documents"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    token_ids = {}
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        token_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()}
    assert decoded == dict(enumerate([*clean, secret_text.replace(password, MASK)]))


def test_each_cleaning_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, documents
):
    texts = [corpora.prose(200, 0), None, "", "x" * 20_000]
    sizes = [None if text is None else len(text) for text in texts]
    rows = [(n, text, None, None, sizes[n]) for n, text in enumerate(texts)]
    docs = documents([*rows, rows[0]], queries.SCHEMAS["documents"])
    expected_ids_by_stage = [[0, 0], [0, 1, 3], [0, 0, 1, 2, 3], [0, 0, 1, 2, 3]]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        actual = corpora.sort_rows(stage(spark, docs, "").collect())
        assert actual == [
            (*rows[n], *corpora.CONFLICTING_COLUMN_NAMES) for n in expected_ids
        ]


def test_each_stage_handles_empty_input_with_extra_columns(spark, documents):
    docs = documents([], queries.SCHEMAS["documents"])
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        result = stage(spark, docs, "")
        assert result.dtypes == docs.dtypes and result.count() == 0
    assert packing_stage(spark, docs, "").count() == 0


def test_operators_tolerate_task_retries_without_package_installed_on_executors(
    tmp_path,
):
    script = Path(__file__).with_name("prepare_with_failures.py")
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    # Python workers inherit PYTHONPATH and the working directory, but not sys.path.
    bootstrap_code = (
        f"import runpy, sys; sys.path.insert(0, {str(script.parents[2])!r}); "
        f"runpy.run_path({str(script)!r}, run_name='__main__')"
    )
    command = [sys.executable, "-c", bootstrap_code]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=600)
