"""Promote a candidate release only if it outperforms the serving release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import materialize
from newsgauge.operators.corpus import ARTICLE_KEY
from newsgauge.operators.linear import LinearSvm
from newsgauge.operators.metrics import compute_model_outcomes
from newsgauge.operators.release import Release
from newsgauge.operators.sampling import TEST, TRAIN, side
from newsgauge.operators.scoring import SVM, compute_margins
from newsgauge.operators.tfidf import Vectorizer
from newsgauge.operators.training import fit_model
from newsgauge.sources.releases import load_release, save_release
from newsgauge.workflow.workspace import Workspace

DECISION_REPORT = "promotion"

_MARGIN_COLUMNS = ("saved_margin", "candidate_margin")


def train_and_promote_candidate(
    workspace: Workspace,
    serving_release: Release,
    split_df: DataFrame,
    trainer: LinearSvm = LinearSvm(),
) -> DataFrame:
    """Train a candidate SVM and promote it if its test F1 exceeds that of ``serving_release``.

    ``split_df`` is a stored corpus with a train/test split, cleaned by ``serving_release``. The
    decision is written to a report. The vocabulary and model are replaced atomically, and are left
    unchanged if the candidate scores lower, ties or fails. The release from the workspace's own run
    is retained because the stored features depend on it.

    Returns the decision along with each article's margin under the previous release, the candidate
    and the resulting serving release, reloaded from storage.
    """
    train_df = side(split_df, TRAIN)
    vectorizer = Vectorizer.fit(train_df)
    model = fit_model(vectorizer.transform(train_df), vectorizer.width, trainer)
    candidate = Release(serving_release.cleaner, vectorizer, {SVM: model})

    margin_exprs = dict(
        zip(_MARGIN_COLUMNS, map(_svm_margin, (serving_release, candidate)))
    )
    scores = materialize(split_df.withColumns(margin_exprs), "scores")
    test_scores = side(scores, TEST).unpivot(
        "label", _MARGIN_COLUMNS, "model", "margin"
    )
    saved_f1, candidate_f1 = (
        row.f1 for row in compute_model_outcomes(test_scores, _MARGIN_COLUMNS).collect()
    )
    promoted = candidate_f1 > saved_f1
    decision = {
        "saved_f1": saved_f1,
        "candidate_f1": candidate_f1,
        "promoted": promoted,
    }
    decision = [F.lit(value).alias(name) for name, value in decision.items()]

    if promoted:
        save_release(candidate, workspace.serving_path)
    workspace.summarize(**{DECISION_REPORT: workspace.spark.range(1).select(*decision)})
    served_margin = _svm_margin(
        load_release(workspace.spark, workspace.path_in_service(), [SVM])
    )
    served_margin = served_margin.alias("served_margin")
    return scores.select(
        *ARTICLE_KEY, "split", *_MARGIN_COLUMNS, served_margin, *decision
    )


def _svm_margin(release: Release) -> Column:
    return compute_margins(
        release.vectorizer.features(F.col("clean_text")), [release.models[SVM]]
    )[0]
