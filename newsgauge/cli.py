"""The command line: run the workflow, classify texts, show a report or run a ready-made job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from newsgauge.cluster import repartition_if_needed
from newsgauge.operators.cleaning import Cleaner
from newsgauge.operators.sampling import SEED
from newsgauge.operators.scoring import SVM
from newsgauge.operators.vocabulary import BIGRAMS, TermSettings
from newsgauge.plans import (
    evaluation,
    exploration,
    features,
    preparation,
    scorecards,
    serving,
    training,
)
from newsgauge.session import build_session
from newsgauge.sources.csv_files import write_csv
from newsgauge.sources.english import load_english_word_lists
from newsgauge.sources.releases import load_release, read_release
from newsgauge.sources.tables import read_word_lists
from newsgauge.workflow.runner import STEPS, StepFailed, Workflow
from newsgauge.workflow.steps import CsvSource
from newsgauge.workflow.workspace import Workspace

logger = logging.getLogger("newsgauge")

_JOB_MODULES = (
    exploration,
    preparation,
    features,
    training,
    evaluation,
    scorecards,
    serving,
)
_MAX_DISPLAY_ROWS = 50


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if error_message := _check_required_options(options):
        parser.error(error_message)
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.WARNING if options.quiet else logging.INFO)
    try:
        options.command(build_session(options.local_cores), options)
    except StepFailed as exc:
        logger.error("%s: %s", exc, exc.__cause__)
        return 1
    return 0


def _check_required_options(options: argparse.Namespace) -> str | None:
    """Return an error message if the command is missing a required option, otherwise None.

    These options have no default because any default would silently degrade or lose results.
    """
    if options.command is _run and "preprocess_corpus" in (options.step or STEPS):
        if not _has_word_list_option(options):
            return (
                "cleaning needs --wordnet or --word-lists, or --no-lemmas to go without"
            )
    if (
        options.command is _job
        and _accepts_output_dir(options.name)
        and not options.workspace
    ):
        return f"{options.name} saves tables or models, so it needs --workspace"
    return None


def _has_word_list_option(options: argparse.Namespace) -> bool:
    return bool(options.word_lists or options.wordnet or options.no_lemmas)


def _accepts_output_dir(job_name: str) -> bool:
    return "output_dir" in inspect.signature(available_jobs()[job_name]).parameters


def _build_cleaner(spark: SparkSession, options: argparse.Namespace) -> Cleaner:
    if options.word_lists:
        word_lists = read_word_lists(spark, options.word_lists)
    else:
        word_lists = load_english_word_lists(spark, options.wordnet)
    return Cleaner(word_lists.without_lemmas() if options.no_lemmas else word_lists)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    workflow = Workflow(
        Workspace(spark, options.workspace),
        CsvSource(options.fake, id_column=options.id_column),
        CsvSource(options.real, id_column=options.id_column),
        _build_cleaner(spark, options) if _has_word_list_option(options) else None,
        TermSettings(options.max_words, options.min_documents, options.max_terms),
        options.seed,
    )
    workflow.run(options.step or STEPS, options.resume)


def _classify(spark: SparkSession, options: argparse.Namespace) -> None:
    models = [options.model]
    if options.workspace:
        release = load_release(
            spark, Workspace(spark, options.workspace).path_in_service(), models
        )
    else:
        release = read_release(spark, options.data, models)
    if options.input:
        texts_df = repartition_if_needed(spark.read.parquet(options.input))
    else:
        texts_df = spark.createDataFrame(
            [(text,) for text in options.text], [options.column]
        )
    _write_or_show(
        release.classify(texts_df, options.column, options.model), options.output
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        Workspace(spark, options.workspace).report(options.name).read(), None
    )


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = available_jobs()[options.name]
    output_dir_args = [options.workspace] if _accepts_output_dir(options.name) else []
    _write_or_show(job(spark, options.data, *output_dir_args), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if not output_path:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif output_path.endswith(".csv"):
        write_csv(df, output_path)
    else:
        df.write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="newsgauge", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="do not log steps and reports"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    output_help = "new folder for the result: CSV if it ends in .csv, else Parquet"

    run = commands.add_parser("run", help="go from two CSV sources to judged models")
    run.set_defaults(command=_run)
    run.add_argument(
        "--fake", required=True, help="CSV file or folder of fake articles"
    )
    run.add_argument(
        "--real", required=True, help="CSV file or folder of real articles"
    )
    run.add_argument(
        "--id-column", help="a column of unique whole numbers to use as doc_id"
    )
    run.add_argument(
        "--workspace", required=True, help="folder for tables, models and reports"
    )
    language_group = run.add_mutually_exclusive_group()
    language_group.add_argument(
        "--word-lists", help="folder with the three word list tables"
    )
    language_group.add_argument(
        "--wordnet", help="WordNet database folder, for English lemmas"
    )
    run.add_argument("--no-lemmas", action="store_true", help="only drop stop words")
    run.add_argument(
        "--step", action="append", choices=STEPS, help="run only these steps"
    )
    run.add_argument(
        "--resume", action="store_true", help="reuse the steps that have finished"
    )
    run.add_argument(
        "--max-words", type=int, default=BIGRAMS.max_words, help="words per term"
    )
    run.add_argument(
        "--max-terms", type=int, default=BIGRAMS.max_terms, help="vocabulary cap"
    )
    run.add_argument("--min-documents", type=int, default=BIGRAMS.min_documents)
    run.add_argument("--seed", type=int, default=SEED)

    classify = commands.add_parser("classify", help="give verdicts on new texts")
    classify.set_defaults(command=_classify)
    release_group = classify.add_mutually_exclusive_group(required=True)
    release_group.add_argument(
        "--workspace", help="use the release that a run saved here"
    )
    release_group.add_argument(
        "--data", help="use the release whose tables lie in this folder"
    )
    input_group = classify.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--text", action="append", help="a text to classify; may be repeated"
    )
    input_group.add_argument("--input", help="Parquet table of texts")
    classify.add_argument(
        "--column", default="text", help="the column that holds the text"
    )
    classify.add_argument("--model", default=SVM)
    classify.add_argument("--output", help=output_help)

    report = commands.add_parser(
        "report", help="show the newest version of a saved report"
    )
    report.set_defaults(command=_report)
    report.add_argument("name")
    report.add_argument("--workspace", required=True)

    job = commands.add_parser("job", help="run a ready-made job on a folder of tables")
    job.set_defaults(command=_job)
    job.add_argument(
        "name", choices=sorted(available_jobs()), metavar="name", help="%(choices)s"
    )
    job.add_argument("--data", required=True, help="folder of input tables")
    job.add_argument(
        "--workspace", help="required by the jobs that save tables or models"
    )
    job.add_argument("--output", help=output_help)
    return parser
