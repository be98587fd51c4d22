"""Shared fixtures: a Spark session, small word lists, and sample tables with edge-case rows."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from newsgauge.cluster import CHECKPOINT_DIR_KEY
from newsgauge.operators.cleaning import Cleaner
from newsgauge.operators.lexicon import WordLists
from newsgauge.session import build_session
from newsgauge.sources.tables import SCHEMAS
from tests import brute_force, samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_dir = str(tmp_path_factory.mktemp("shared"))
    settings = {"spark.driver.memory": "4g", CHECKPOINT_DIR_KEY: checkpoint_dir}
    session = SparkSession.getActiveSession() or build_session(
        local_cores=4, settings=settings
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a list of tuples and a schema string."""
    return lambda rows, schema: samples.frame(spark, rows, schema)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory of sample tables (about 1,000 articles), each with edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    samples.copy_with_edge_case_rows(
        Path(os.environ["TEST_DATA_DIR"], "sf0.01"), tables_dir
    )
    return str(tables_dir)


@pytest.fixture(scope="session")
def word_lists(frame) -> WordLists:
    return WordLists(
        frame([(word,) for word in brute_force.STOP_WORDS], SCHEMAS["stop_words"]),
        frame([(noun,) for noun in brute_force.NOUNS], SCHEMAS["noun_lemmas"]),
        frame(brute_force.LEMMA_EXCEPTIONS, SCHEMAS["lemma_exceptions"]),
    )


@pytest.fixture(scope="session")
def cleaner(word_lists) -> Cleaner:
    return Cleaner(word_lists)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as a string."""

    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan
