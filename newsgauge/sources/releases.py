"""Save and load releases as Parquet tables: word lists, vocabulary, intercepts and coefficients."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.cluster import collect_bounded, run_concurrently
from newsgauge.operators.cleaning import Cleaner
from newsgauge.operators.release import Release
from newsgauge.operators.scoring import (
    MAX_BROADCAST_COEFFICIENTS,
    MODEL_NAMES,
    LinearModel,
)
from newsgauge.operators.tfidf import Vectorizer
from newsgauge.sources.tables import (
    SCHEMAS,
    read_table,
    read_word_lists,
    table_path,
    write_tables,
)
from newsgauge.sources.versions import VersionStore
from newsgauge.sources.vocabularies import load_vectorizer, save_vectorizer

_VOCABULARY_TABLE = "saved_vocabulary"


def read_release(
    spark: SparkSession, data_dir: str, models: Sequence[str] = MODEL_NAMES
) -> Release:
    """Load a release with the requested models from the tables in ``data_dir``.

    A missing table or model raises an error. Missing coefficients default to 0.
    """
    vocabulary = read_table(spark, data_dir, _VOCABULARY_TABLE)
    loaders = [
        lambda: Cleaner(read_word_lists(spark, data_dir)),
        lambda: load_vectorizer(
            spark, table_path(data_dir, _VOCABULARY_TABLE), SCHEMAS[_VOCABULARY_TABLE]
        ),
    ]
    if not models:
        return Release(*run_concurrently(spark, *loaders), {})

    is_requested = F.col("model").isin(*models)
    models_df = read_table(spark, data_dir, "saved_models").filter(is_requested)
    coefficients_df = read_table(spark, data_dir, "saved_coefficients").filter(
        is_requested
    )
    in_vocabulary_df = coefficients_df.join(vocabulary, "term", "left_semi")
    cleaner, vectorizer, model_rows, coefficients = run_concurrently(
        spark,
        *loaders,
        lambda: collect_bounded(models_df, len(models), "models").to_pylist(),
        lambda: collect_bounded(
            in_vocabulary_df, MAX_BROADCAST_COEFFICIENTS, "coefficients"
        ),
    )
    loaded_models = {
        row["model"]: _build_linear_model(row, coefficients, vectorizer)
        for row in model_rows
    }
    if missing_models := [name for name in models if name not in loaded_models]:
        raise LookupError(
            f"no saved model {', '.join(map(repr, missing_models))} in {data_dir}"
        )
    return Release(cleaner, vectorizer, {name: loaded_models[name] for name in models})


def _build_linear_model(
    model_row: dict, coefficients: pa.Table, vectorizer: Vectorizer
) -> LinearModel:
    model_coefficients = coefficients.filter(
        pc.equal(coefficients["model"], model_row["model"])
    )
    coef = np.zeros(vectorizer.width)
    coef[pc.index_in(model_coefficients["term"], vectorizer.terms).to_numpy()] = (
        model_coefficients["coef"]
    )
    return LinearModel(coef, model_row["intercept"], dict(model_row["details"] or ()))


def save_release(release: Release, path: str) -> None:
    """Atomically replace the release at ``path``. Raise if any model has not converged."""
    for name, model in release.models.items():
        if not model.details.get("converged", True):
            raise ValueError(f"the model {name!r} has not converged")
    spark = release.vectorizer.spark
    tables = release.cleaner.word_lists._asdict() | _build_model_tables(release)
    with VersionStore(spark, path).publish() as version_dir:
        run_concurrently(
            spark,
            lambda: write_tables(spark, tables, version_dir),
            lambda: save_vectorizer(
                release.vectorizer, table_path(version_dir, _VOCABULARY_TABLE)
            ),
        )


def _build_model_tables(release: Release) -> dict[str, DataFrame]:
    vectorizer = release.vectorizer
    models = release.models
    details = [dict(model.details) for model in models.values()]
    columns_by_table = {
        "saved_models": {
            "model": list(models),
            "intercept": [model.intercept for model in models.values()],
            "details": pa.array(details, pa.map_(pa.string(), pa.float64())),
        },
        "saved_coefficients": {
            "model": np.repeat(list(models), vectorizer.width),
            "term": pa.concat_arrays([vectorizer.terms] * len(models)),
            "coef": np.concatenate([model.coef for model in models.values()]),
        },
    }
    return {
        name: vectorizer.spark.createDataFrame(
            pa.table(columns), SCHEMAS[name]
        ).coalesce(1)
        for name, columns in columns_by_table.items()
    }


def load_release(
    spark: SparkSession, path: str, models: Sequence[str] = MODEL_NAMES
) -> Release:
    """Load the latest complete release that ``save_release`` wrote to ``path``."""
    return read_release(spark, VersionStore(spark, path).latest(), models)
