"""Test data and builders. All texts are synthetic, and the malformed ones are intentional."""

from __future__ import annotations

import math
import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsgauge.sources.tables import SCHEMAS

# Three fake and two real texts, few enough to compute the features and models by hand.
TRAINING_TEXTS = [
    "shock claim shock claim vote",
    "shock claim secret",
    "shock claim senate vote",
    "senate vote budget",
    "senate vote senate",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "null",
    "NA",
    "42 it is",
    "zzqqy",
    'He said "no",\r\nand\rleft \\" \\',
    '<a href="http://x.example">link</a> <b\n>bold<i\r> www. www.x httpd xhttp',
    "İstanbul Kelvin café café ﬁnal \U0001f525 слово",
    "http://x\xa0one http://x\x1ftwo http://x\u200bthree",
    "palpemae rilkkromae palpemae",
    "long" * 3000,
    "again and again " * 4000,
    "CITY (Wire) - ",
    "CITY (Wire) - TOWN (Post) - twice",
    "x" * 61 + "(Wire) - too far",
    "CITY\n(Wire) - on the second line",
]

EDGE_CASE_FILES = [
    ("Fake.csv", ""),
    ("True.csv", "\ufeff\r\n\n"),
    ("True.csv", "title,text"),
    ("fake.csv", "title,text\nwrong,name\nway,too,long\n"),
    ("Fake.csv", "title,Text\nwrong,case\nshort\n"),
    (
        "Fake.csv",
        '\ufeff"text",x,title\r\n\r\n"a ""b"",\r\n\r\nc",1,\\\r\n""\r\n \r\n,,,\r\n"NA",,z',
    ),
    ("True.csv", 'title,text\nlone\rreturn,"' + 'very ""long"" cell\n' * 5000 + '"\n'),
]

_MIDNIGHT = datetime(2025, 3, 1, tzinfo=timezone.utc)
_EDGE_CASE_TIMESTAMPS = [
    None,
    _MIDNIGHT,
    _MIDNIGHT,
    datetime(1969, 12, 31, 23, 59, 59, 500, timezone.utc),
]
_EDGE_CASE_SUBJECTS = [None, "", " ", " World ", "WORLD"]
_EDGE_CASE_SCORES = {
    "no usable row": [(None, 1.0), (1, None), (0, math.nan), (1, math.inf), (2, 1.0)],
    "one row": [(1, -1.0)],
    "zeros": [(0, 0.0), (1, -0.0), (1, 0.0), (0, -math.inf)],
    "extremes": [(0, 1e300), (1, -1e300), (1, 5e-324), (0, 3.0), (1, 0.75)],
    "": [(0, 2.0), (0, 1.0), (0, -1.0), (0, -2.0)],
}


def _make_edge_case_rows() -> dict[str, list[dict]]:
    texts = list(enumerate(EDGE_CASE_TEXTS * 3, start=-100))
    articles = [
        {
            "doc_id": n,
            "title": EDGE_CASE_TEXTS[n % 5],
            "text": text,
            "subject": _EDGE_CASE_SUBJECTS[n % 5],
        }
        for n, text in texts
    ]
    submissions = [
        {
            "submission_id": n,
            "story_id": n // 5,
            "sent_at": _EDGE_CASE_TIMESTAMPS[n % 4],
            "text": text,
        }
        for n, text in texts
    ]
    return {
        "fake_articles": articles,
        "real_articles": articles[::2],
        "submissions": submissions * 2,
        "pages": [{"page_id": n, "html": text} for n, text in texts],
        "documents": [
            {"doc_id": n, "text": text} for n, text in texts if (text or "").isascii()
        ],
        "labels": [{"doc_id": n, "toxic": (None, 0, 1, 2)[n % 4]} for n, _ in texts],
        "article_files": [
            {"file_id": n, "file_name": name, "csv_text": text}
            for n, (name, text) in enumerate(EDGE_CASE_FILES * 2, start=-100)
        ],
        "holdout_scores": [
            {
                "sample_id": 1,
                "model": model,
                "fold": 0,
                "label": label,
                "margin": margin,
            }
            for model, rows in _EDGE_CASE_SCORES.items()
            for label, margin in rows
        ],
    }


def copy_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables, appending rows with nulls, duplicates and edge-case values."""
    edge_case_rows = _make_edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


_TOPIC_WORDS = (
    "shock secret hoax exposed miracle banned wolves mice",
    "senate budget vote minister treaty court cities towers",
)
_COMMON_WORDS = "the people today report claim money health school and water"


def make_labelled_texts(count: int, seed: int = 0) -> list[tuple[int, int, str]]:
    """Generate (label, doc_id, text) rows whose words predict the label, with some noise."""
    rng = random.Random(seed)
    rows = []
    for doc_id in range(count):
        label = int(rng.random() < 0.45)
        topic = label if rng.random() < 0.93 else 1 - label
        words = f"{_TOPIC_WORDS[topic]} {_COMMON_WORDS}".split()
        rows.append((label, doc_id, " ".join(rng.choices(words, k=rng.randint(6, 25)))))
    return rows
