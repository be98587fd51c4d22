"""Tests for CSV ingestion and file validation, using synthetic data, some deliberately malformed."""

import csv
import io
import itertools
from collections import Counter

import pytest
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from newsgauge.operators.corpus import with_label
from newsgauge.operators.sampling import stratified_split
from newsgauge.sources.csv_files import LINEAGE_COLUMNS, read_csv_source
from newsgauge.sources.tables import SCHEMAS
from newsgauge.workflow import steps
from newsgauge.workflow.intake import (
    REJECTED_FILES,
    REJECTED_RECORDS,
    validate_deliveries,
)
from newsgauge.workflow.workspace import Workspace
from tests import samples

FRAGMENTS = ['"', ",", "\\", "\n", "\r", " ", "a", "#", "NA", "\x00", "\ufeff"]
cells = st.lists(st.sampled_from(FRAGMENTS), max_size=4).map("".join)
headers = st.sampled_from(
    [["title", "text"], ["site", "text", "subject", "title", "published"]]
)
files = st.tuples(
    headers,
    st.lists(st.lists(cells, max_size=6), max_size=5),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


def read_csv_articles(spark, path, schema=None, id_column=None):
    return read_csv_source(spark, path, schema, id_column).articles.drop(
        *LINEAGE_COLUMNS
    )


def test_generates_missing_ids_in_file_order(spark, tmp_path):
    path = tmp_path / "articles.csv"
    lines = [
        "title,text",
        '"Budget, again","He said ""no"""',
        ",Body",
        "Title,NA",
        ",",
        "",
    ]
    path.write_bytes("\r\n".join(lines).encode())
    assert read_csv_articles(spark, str(path)).collect() == [
        ("Budget, again", 'He said "no"', 0),
        (None, "Body", 1),
        ("Title", None, 2),
        (None, None, 3),
    ]


def test_missing_path_or_column_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv_articles(spark, str(tmp_path / "absent.csv"), SCHEMAS["fake_articles"])
    (tmp_path / "other.csv").write_text("title,body\na,b\n")
    with pytest.raises(ValueError, match="lacks the column text"):
        read_csv_articles(spark, str(tmp_path / "other.csv"))


def test_uses_per_file_headers_and_reports_malformed_input(spark, tmp_path):
    contents = {
        "a b.csv": "title,text,subject\nd,e\n\nway,too,long,\nf,g,h",
        "more/b.csv": '\ufeffsite,text,title\r\n5" disk,"i\r\n\r\nj",k\r\n',
        "empty.csv": "",
        "blank.csv": "\r\n\n",
        "marked.csv": '\ufeff\n\ntext,title\r\nn,o\n\r\np,"q\r"\n',
        "other.csv": "title,Text\nl,m\n",
    }
    (tmp_path / "more").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    articles, skipped = read_csv_source(spark, str(tmp_path))
    assert sorted(articles.drop("doc_id").collect()) == [
        ("d", "e", None, None, "a b.csv", 1),
        ("f", "g", "h", None, "a b.csv", 3),
        ("k", "i\r\n\r\nj", None, '5" disk', "more/b.csv", 1),
        ("o", "n", None, None, "marked.csv", 1),
        ("q\r", "p", None, None, "marked.csv", 2),
    ]
    assert sorted(skipped.collect()) == [
        ("a b.csv", 2, "long_record", "way,too,long,"),
        ("blank.csv", None, "empty", None),
        ("empty.csv", None, "empty", None),
        ("other.csv", None, "missing_column", None),
    ]
    assert not any(
        name.endswith(".csv") for name in articles.inputFiles() + skipped.inputFiles()
    )


def test_records_are_not_reparsed_on_each_read(spark, tmp_path, plan):
    (tmp_path / "articles.csv").write_text('title,text\n"é, ""ü""",b\n"c,""d""",e,\n')
    articles, skipped = read_csv_source(spark, str(tmp_path))
    assert "regexp_extract_all" not in plan(articles) + plan(skipped)
    assert articles.select("title", "text").collect() == [('é, "ü"', "b")]
    assert skipped.select("record_no", "record").collect() == [(2, '"c,""d""",e,')]


@pytest.mark.parametrize(
    ("pattern", "fault"),
    [("", "no whole number"), ("{}", "the id 0 again"), ("A-{}", "no whole")],
)
def test_source_ids_stay_strings_unless_id_column_is_set(
    spark, tmp_path, pattern, fault
):
    records = "".join(f"{pattern.format(number)},same,text\n" for number in range(5))
    for number in range(20):
        (tmp_path / f"{number}.csv").write_text(f"doc_id,title,text\n{records}")
    rows = stratified_split(
        with_label(read_csv_articles(spark, str(tmp_path)), 0)
    ).collect()
    assert Counter(row.split for row in rows) == {"train": 80, "test": 20}
    assert len({row.doc_id for row in rows}) == 100
    assert {row.delivered_id for row in rows} == {
        pattern.format(n) or None for n in range(5)
    }
    with pytest.raises(ValueError, match=fault):
        read_csv_source(spark, str(tmp_path), id_column="doc_id")


def test_combined_table_file_count_scales_with_source_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(steps, "_STORED_BYTES_PER_FILE", 100_000)
    path = tmp_path / "articles.csv"
    path.write_text(
        "title,text\n" + "".join(f"title {n},text {n}\n" for n in range(500))
    )
    source = steps.CsvSource(str(path))
    combined = steps.load_and_explore(Workspace(spark), source, source)
    assert combined.count() == 1000
    assert len(combined.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_validation_quarantines_bad_files_and_long_records(spark, frame, tmp_path):
    malformed_file = ("Fake.csv", 'title,text\n"never closed,x\n5" disk,"a"b\n')
    rows = [
        (n, *file) for n, file in enumerate([*samples.EDGE_CASE_FILES, malformed_file])
    ]
    workspace = Workspace(spark, str(tmp_path))
    report = validate_deliveries(workspace, frame(rows, SCHEMAS["article_files"]))
    assert sorted(report.collect())[:-1] == [
        (0, "empty", 0, 0, 0, 0),
        (1, "empty", 0, 0, 0, 0),
        (2, "ok", 0, 0, 0, 0),
        (3, "unknown_name", 2, 0, 1, 0),
        (4, "missing_column", 2, 1, 0, 0),
        (5, "ok", 5, 2, 1, 4),
        (6, "ok", 1, 0, 0, 1),
    ]
    rejected_files = (
        workspace.table(REJECTED_FILES).read().select("file_id", "reason", "csv_text")
    )
    reasons = {0: "empty", 1: "empty", 3: "unknown_name", 4: "missing_column"}
    assert sorted(rejected_files.collect()) == [
        (n, reason, rows[n][2]) for n, reason in reasons.items()
    ]
    rejected_records = (
        workspace.table(REJECTED_RECORDS).read().select("file_id", "record")
    )
    assert sorted(rejected_records.filter("file_id < 7").collect()) == [
        (3, "way,too,long"),
        (5, ",,,"),
    ]
