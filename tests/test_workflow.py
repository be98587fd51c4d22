"""End-to-end tests of the six workflow steps and the CLI, on two small synthetic CSV files."""

import csv
import dataclasses
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from newsgauge import cli
from newsgauge.operators.sampling import shuffle_rows, stratified_split
from newsgauge.operators.scoring import MODEL_NAMES, SVM
from newsgauge.sources.feature_store import load_examples
from newsgauge.sources.releases import load_release
from newsgauge.sources.tables import table_path
from newsgauge.workflow import steps
from newsgauge.workflow.promotion import train_and_promote_candidate
from newsgauge.workflow.workspace import Workspace
from tests import samples

# "page not found" appears under both labels, so no model can classify every article correctly.
ARTICLES = samples.make_labelled_texts(180) + [
    (n % 2, n, "page not found") for n in range(20)
]
EMPTY_ARTICLES = [["NA", ""], ["42", "the <b>"]]


@pytest.fixture(scope="module")
def sources(tmp_path_factory, word_lists):
    source_dir = tmp_path_factory.mktemp("sources")
    for label, name in enumerate(["fake.csv", "real.csv"]):
        rows = [
            ["Today", text.replace(" ", ",\n", 1)]
            for row_label, _, text in ARTICLES
            if row_label == label
        ]
        with open(source_dir / name, "w", newline="") as file:
            csv.writer(file).writerows([["title", "text"], *rows, *EMPTY_ARTICLES])
    for name, df in word_lists._asdict().items():
        df.write.parquet(table_path(str(source_dir), name))
    return source_dir


@pytest.fixture(scope="module")
def finished(spark, sources, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("workspace"))
    input_args = [
        f"--fake={sources}/fake.csv",
        f"--real={sources}/real.csv",
        f"--word-lists={sources}",
    ]
    assert cli.main(["--quiet", "run", *input_args, f"--workspace={root}"]) == 0
    return Workspace(spark, root)


def report(workspace, name):
    return workspace.report(name).read().collect()


def test_models_are_accurate_and_reports_are_consistent(finished):
    assert [row.train_rows for row in report(finished, "fold_results")] == [160] * 15
    assert min(row.mean_f1 for row in report(finished, "model_comparison")) > 0.8

    summary = {row.model: row for row in report(finished, steps.SUMMARY)}
    assert set(summary) == set(MODEL_NAMES)
    for model, row in summary.items():
        assert (row.train_rows, row.test_rows) == (160, 40)
        assert row.accuracy == (row.tn + row.tp) / 40 > 0.8
        assert (model, 1, 1, row.tp) in report(finished, "confusion_matrices")
    assert len(report(finished, "class_reports")) == 15
    assert (
        sum(point.fpr == point.tpr == 1 for point in report(finished, "roc_points"))
        == 3
    )

    misclassified = report(finished, "errors")
    assert len(misclassified) == summary[SVM].fp + summary[SVM].fn > 0
    assert report(finished, "error_directions")[0][:3] == (
        40,
        summary[SVM].fn,
        summary[SVM].fp,
    )
    assert len(report(finished, "error_sample")) == min(len(misclassified), 5)
    assert len(report(finished, "top_terms")) == 40


def test_cli_classifies_new_texts_with_saved_release(spark, finished, tmp_path):
    text_args = [
        "--text=Secret miracle hoax EXPOSED",
        "--text=The senate vote on the budget treaty",
    ]
    output_path = str(tmp_path / "verdicts")
    cli.main(
        [
            "--quiet",
            "classify",
            f"--workspace={finished.root}",
            *text_args,
            f"--output={output_path}",
        ]
    )
    assert [
        row.verdict for row in sorted(spark.read.parquet(output_path).collect())
    ] == ["FAKE", "REAL"]


def test_cli_prints_reports_and_exports_job_output(
    spark, finished, data_dir, tmp_path, capsys
):
    cli.main(["--quiet", "report", steps.SUMMARY, f"--workspace={finished.root}"])
    assert SVM in capsys.readouterr().out
    output_path = str(tmp_path / "profile.csv")
    cli.main(
        [
            "--quiet",
            "job",
            "null_profile",
            f"--data={data_dir}",
            f"--output={output_path}",
        ]
    )
    assert "text_full" in [
        row.column_name for row in spark.read.csv(output_path, header=True).collect()
    ]


def test_combined_table_is_stored_in_shuffled_order(finished):
    table = finished.table(steps.COMBINED)
    stored_rows = pq.read_table(table.latest(), columns=["label", "doc_id"]).to_pylist()
    shuffled_df = shuffle_rows(table.read()).orderBy("row_no").select("label", "doc_id")
    assert stored_rows == [row.asDict() for row in shuffled_df.collect()]


def test_empty_test_split_yields_zero_metrics_for_every_model(spark, finished):
    empty_df = load_examples(spark, finished.features_path).filter("false")
    models = load_release(spark, finished.release_path).models
    summary_df = steps.evaluate_models(Workspace(spark), empty_df, models)
    assert summary_df.collect() == [
        (model, *[0] * 8, None) for model in sorted(MODEL_NAMES)
    ]


@pytest.mark.parametrize(
    "command, needed",
    [
        ("run --fake=a --real=b --workspace=c", "--no-lemmas to go without"),
        ("job train_and_compare --data=a", "needs --workspace"),
    ],
)
def test_cli_rejects_missing_lemma_or_workspace_options(capsys, command, needed):
    with pytest.raises(SystemExit):
        cli.main(command.split())
    assert needed in capsys.readouterr().err
