"""A model release: everything needed to run inference on raw text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.functions.verdicts import prediction_columns
from newsgauge.operators.cleaning import Cleaner
from newsgauge.operators.scoring import SVM, LinearModel, score
from newsgauge.operators.tfidf import Vectorizer


@dataclass(frozen=True)
class Release:
    """Named models, bundled with the text cleaner and vectorizer used to train them."""

    cleaner: Cleaner
    vectorizer: Vectorizer
    models: Mapping[str, LinearModel]

    def featurize(self, df: DataFrame, text: Column) -> DataFrame:
        """Clean and vectorize raw text into a ``features`` column."""
        cleaned_df = self.cleaner.clean(df, text, output="features")
        return cleaned_df.withColumn(
            "features", self.vectorizer.features(F.col("features"))
        )

    def classify(
        self, df: DataFrame, text_col: str = "text", model_name: str = SVM
    ) -> DataFrame:
        """Add ``margin``, ``predicted``, ``verdict`` and ``confidence`` for a raw text column.

        No rows are dropped: null or empty text is scored using only the intercept.
        """
        scored_df = score(self.featurize(df, F.col(text_col)), self.models[model_name])
        return scored_df.withColumns(prediction_columns(F.col("margin")))
