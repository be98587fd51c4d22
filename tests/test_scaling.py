"""Tests for cluster-scale behavior: query plans, size limits and shared scratch storage."""

import os
import re
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsgauge import cluster
from newsgauge.operators.cleaning import Cleaner
from newsgauge.operators.corpus import clean_articles
from newsgauge.operators.sampling import stratified_folds, stratified_split
from newsgauge.operators.tfidf import Vectorizer
from newsgauge.operators.vocabulary import fit_vocabulary, compute_partial_term_totals
from newsgauge.sources.deliveries import parse_delivered_articles
from newsgauge.sources.files import exists
from newsgauge.sources.releases import read_release
from newsgauge.sources.tables import read_articles, read_table


@pytest.fixture(scope="module")
def release(spark, data_dir):
    return read_release(spark, data_dir)


@pytest.fixture(scope="module")
def corpus(spark, data_dir, release):
    return clean_articles(read_articles(spark, data_dir), release.cleaner)


def test_classify_avoids_shuffle_and_reads_only_text_column(
    spark, data_dir, release, plan
):
    verdicts_df = release.classify(read_table(spark, data_dir, "submissions"))
    query_plan = plan(verdicts_df.select("margin", "verdict", "confidence"))
    assert "Exchange" not in query_plan
    assert "ReadSchema: struct<text:string>" in query_plan
    assert (
        query_plan.count("regexp_extract_all")
        == query_plan.count("ArrowEvalPython")
        == 1
    )


def test_fit_vocabulary_cleans_once_and_shuffles_once(corpus, plan):
    query_plan = plan(fit_vocabulary(corpus))
    assert query_plan.count("Exchange") == 1
    assert query_plan.count("regexp_extract_all") <= query_plan.count("FileScan") == 2


def test_splitting_and_parsing_avoid_shuffling_text(spark, data_dir, plan):
    articles_df = read_articles(spark, data_dir)
    assert "Exchange" not in plan(stratified_folds(stratified_split(articles_df)))
    parse_plan = plan(
        parse_delivered_articles(read_table(spark, data_dir, "article_files"))
    )
    assert "Exchange" not in parse_plan and "Python" not in parse_plan
    assert parse_plan.count("regexp_extract_all(csv_text") == 1


def test_only_small_inputs_are_repartitioned(spark, tmp_path, plan):
    for name, num_files in [("one", 1), ("many", 8)]:
        spark.range(100, numPartitions=num_files).write.parquet(str(tmp_path / name))
    assert "Exchange" in plan(
        cluster.repartition_if_needed(spark.read.parquet(str(tmp_path / "one")))
    )
    assert "Exchange" not in plan(
        cluster.repartition_if_needed(spark.read.parquet(str(tmp_path / "many")))
    )
    assert "Exchange" not in plan(cluster.repartition_if_needed(spark.range(10**12)))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert cluster.collect_bounded(spark.range(5), 5, "numbers").num_rows == 5
    with pytest.raises(ValueError, match="numbers: expected at most 4 rows"):
        cluster.collect_bounded(spark.range(5), 4, "numbers")


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(30_000).withColumn("key", F.least("id", F.lit(10)))
    lookup_df = spark.range(5, 20).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    joined_df = cluster.salted_join(skewed_df, lookup_df, "key", F.col("id"), "left")
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("found"))
        .collect()
    )
    _, row_counts, match_counts = zip(*partition_stats)
    assert (sum(row_counts), sum(match_counts)) == (30_000, 29_995)
    assert max(row_counts) < 1.2 * 30_000 / cluster.parallelism(spark)


def test_coalesced_partition_count_scales_with_input_size(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    partition_counts = []
    for num_rows in (50_000, 200_000):
        spark.range(num_rows).select(F.xxhash64("id").alias("draw")).write.parquet(
            f"{tmp_path}/{num_rows}"
        )
        input_df = spark.read.parquet(f"{tmp_path}/{num_rows}")
        partition_counts.append(
            cluster.coalesce_input_splits(input_df).rdd.getNumPartitions()
        )
        assert 7 < input_df.rdd.getNumPartitions() / partition_counts[-1] < 9
    assert partition_counts[1] > 3 * partition_counts[0]


@pytest.mark.parametrize("step", ["cleaning", "counting", "weighting"])
def test_arrow_batch_size_is_limited_for_long_texts(spark, frame, word_lists, step):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    texts_df = spark.range(1000, numPartitions=1).select(
        F.lit("word " * 2000).alias("clean_text")
    )
    steps = {
        "cleaning": lambda: Cleaner(word_lists),
        "counting": lambda: compute_partial_term_totals(texts_df, 2),
        "weighting": lambda: Vectorizer(
            frame([("word", 1.0)], "term string, idf double")
        ),
    }
    steps[step]()
    row_counts, byte_counts = zip(
        *texts_df.mapInArrow(measure_batches, "rows long, bytes long").collect()
    )
    assert sum(row_counts) == 1000 and max(byte_counts) < 2_100_000


def test_configured_arrow_batch_size_is_not_overridden(spark):
    with cluster.session_settings(spark, {cluster.ARROW_BATCH_BYTES_KEY: "12345678"}):
        cluster.limit_arrow_batch_size(spark)
        assert spark.conf.get(cluster.ARROW_BATCH_BYTES_KEY) == "12345678"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = cluster.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    checkpoint_dir = spark.conf.get(cluster.CHECKPOINT_DIR_KEY).removeprefix("file:")
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


def test_intermediate_tables_are_deleted_on_scope_exit(spark):
    def materialize_table():
        return cluster.materialize(spark.range(3), "numbers").inputFiles()[0]

    retained_path = materialize_table()
    with cluster.releasing_tables(), cluster.ScratchSpace(spark) as scratch:
        scoped_paths = [
            materialize_table(),
            *cluster.run_concurrently(spark, materialize_table),
        ]
        scoped_paths += scratch.store(spark.range(3), "numbers").inputFiles()
        assert all(exists(spark, path) for path in scoped_paths)
    assert exists(spark, retained_path) and not any(
        exists(spark, path) for path in scoped_paths
    )


def test_training_recovers_from_task_failures_on_executors_without_package(tmp_path):
    script = Path(__file__).with_name("train_with_failures.py")
    tables_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    # Python workers inherit PYTHONPATH and the working directory, but not sys.path.
    launch_code = (
        f"import runpy, sys; sys.path.insert(0, {str(script.parents[1])!r}); "
        f"runpy.run_path({str(script)!r}, run_name='__main__')"
    )
    command = [sys.executable, "-c", launch_code, tables_dir]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
