"""Model training, validation and hyperparameter tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.cluster import materialize, releasing_tables
from newsgauge.functions.dates import publication_day
from newsgauge.functions.verdicts import FAKE, REAL, probability
from newsgauge.operators import inspection, metrics
from newsgauge.operators.corpus import ARTICLE_KEY
from newsgauge.operators.linear import LinearSvm, LogisticRegression
from newsgauge.operators.multiclass import predict_classes
from newsgauge.operators.naive_bayes import (
    NaiveBayes,
    aggregate_class_sums,
    collect_class_sums,
)
from newsgauge.operators.release import Release
from newsgauge.operators.sampling import (
    TEST,
    TRAIN,
    side,
    stratified_folds,
    stratified_split,
)
from newsgauge.operators.scoring import NAIVE_BAYES, SVM, build_coefficient_table, score
from newsgauge.operators.tfidf import Vectorizer
from newsgauge.operators.training import Trainer, cross_validate, fit_model
from newsgauge.operators.vocabulary import BIGRAMS, TRIGRAMS
from newsgauge.plans import inputs
from newsgauge.sources.feature_store import FeatureSet
from newsgauge.sources.releases import load_release, read_release, save_release
from newsgauge.sources.tables import read_table
from newsgauge.sources.versions import VersionStore
from newsgauge.workflow import experiments, promotion, steps
from newsgauge.workflow.workspace import Workspace


@releasing_tables()
def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes on the full corpus.

    Return the log probabilities and coefficient of each term.
    """
    examples, vectorizer = inputs.build_corpus_features(spark, data_dir)
    class_sums = collect_class_sums(
        aggregate_class_sums(examples, "label"), vectorizer.width, label=2
    )
    trainer = NaiveBayes()
    model, (log_prob_fake, log_prob_real) = trainer.from_sums(
        class_sums
    ), trainer.log_probabilities(class_sums)
    columns = {
        "log_prob_fake": log_prob_fake,
        "log_prob_real": log_prob_real,
        "coef": model.coef,
    }
    vocabulary_df = vectorizer.vocabulary(**columns)
    return vocabulary_df.select(
        "term", *columns, F.lit(model.intercept).alias("intercept")
    )


@releasing_tables()
def _fit_on_corpus(spark: SparkSession, data_dir: str, trainer: Trainer) -> DataFrame:
    examples, vectorizer = inputs.build_corpus_features(spark, data_dir)
    model = fit_model(examples, vectorizer.width, trainer)
    return build_coefficient_table(model, vectorizer, "objective")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit L2-regularized logistic regression (C=5) on the full corpus."""
    return _fit_on_corpus(spark, data_dir, LogisticRegression())


def fit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM with squared hinge loss (C=1) on the full corpus."""
    return _fit_on_corpus(spark, data_dir, LinearSvm())


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression and return the 20 most predictive terms for each class."""
    return inspection.top_terms(fit_logistic(spark, data_dir))


@releasing_tables()
def holdout_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a naive Bayes baseline on 80% of the corpus, score all rows and report test metrics."""
    workspace = Workspace(spark, output_dir)
    examples, vectorizer = inputs.materialize_features(
        inputs.build_split_features(spark, data_dir)
    )
    model = NaiveBayes().fit(side(examples, TRAIN), vectorizer.width)
    scores = score(examples, model).select(*ARTICLE_KEY, "split", "margin", "predicted")
    saved_scores = workspace.table("baseline_scores").write(scores)
    workspace.summarize(
        baseline_metrics=metrics.compute_outcome_metrics(side(saved_scores, TEST))
    )
    return saved_scores


@releasing_tables()
def cross_validate_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute out-of-fold naive Bayes scores for each article and report F1 per fold."""
    workspace = Workspace(spark, output_dir)
    examples, vectorizer = inputs.materialize_features(
        inputs.build_corpus_features(spark, data_dir)
    )
    trainers = {NAIVE_BAYES: NaiveBayes()}
    scores = cross_validate(
        stratified_folds(examples), vectorizer.width, trainers
    ).scores
    saved_scores = workspace.table("fold_scores").write(
        scores.select("model", *ARTICLE_KEY, "fold", "margin", "predicted")
    )
    workspace.summarize(fold_results=metrics.compute_fold_metrics(saved_scores))
    return saved_scores.drop("model")


@releasing_tables()
def train_and_compare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the three standard models by five-fold F1 on the training split, and save them."""
    workspace = Workspace(spark, output_dir)
    cleaner = inputs.cleaner(spark, data_dir)
    features = steps.vectorize_corpus(
        workspace, inputs.materialize_corpus(spark, data_dir, cleaner)
    )
    return steps.train_and_compare(workspace, features, cleaner)


@releasing_tables()
def tune_svm_cost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the SVM cost by five-fold F1 on the training split, and save the best model."""
    cleaner = inputs.cleaner(spark, data_dir)
    examples, vectorizer = inputs.build_split_features(spark, data_dir, cleaner)
    train_features = inputs.materialize_features(
        FeatureSet(side(examples, TRAIN), vectorizer)
    )
    return experiments.tune_svm_cost(
        Workspace(spark, output_dir), train_features, cleaner
    )


def compare_feature_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether trigrams and a doubled vocabulary improve the SVM on the same test split."""
    split_df = stratified_split(inputs.materialize_corpus(spark, data_dir))
    settings = {"bigram_50k": BIGRAMS, "trigram_100k": TRIGRAMS}
    return experiments.compare_term_settings(split_df, settings)


@releasing_tables()
def resume_svm_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: int = 4,
) -> DataFrame:
    """Refit the SVM with the saved vocabulary in two runs, and save it.

    The first run stops after ``pause_after`` passes. The second resumes from the checkpoint alone.
    """
    workspace = Workspace(spark, output_dir)
    release = read_release(spark, data_dir, models=())
    examples = inputs.build_release_features(spark, data_dir, release).select(
        "label", "features"
    )
    train_features = FeatureSet(materialize(examples, "features"), release.vectorizer)
    checkpoint_table = workspace.table("svm_progress")
    experiments.fit_resumably(
        checkpoint_table, train_features, LinearSvm(), max_passes=pause_after
    )
    model = experiments.fit_resumably(checkpoint_table, train_features, LinearSvm())
    save_release(
        Release(release.cleaner, release.vectorizer, {SVM: model}),
        workspace.release_path,
    )
    return build_coefficient_table(model, release.vectorizer, "objective")


@releasing_tables()
def backtest_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the SVM, evaluating each month with a model trained on all earlier months.

    Articles without a valid publication date are excluded, and their count is reported.
    """
    month = F.left(publication_day(F.col("published")).cast("string"), F.lit(7)).alias(
        "month"
    )
    corpus = inputs.load_corpus(spark, data_dir).select("label", "clean_text", month)
    corpus = materialize(corpus, "corpus", partition_by=["month"])
    undated_count = F.count_if(F.col("month").isNull()).alias("undated")
    counts = corpus.agg(F.count("*").alias("articles"), undated_count)
    Workspace(spark, output_dir).summarize(undated_articles=counts)
    return experiments.backtest(corpus)


def promote_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a candidate SVM and promote it only if it outperforms the serving SVM.

    A workspace with no serving release is initialized with the release saved in ``data_dir``.
    """
    workspace = Workspace(spark, output_dir)
    if VersionStore(spark, workspace.path_in_service()).complete():
        serving_release = load_release(spark, workspace.path_in_service(), [SVM])
    else:
        serving_release = read_release(spark, data_dir, [SVM])
        save_release(serving_release, workspace.serving_path)
    split_df = stratified_split(
        inputs.materialize_corpus(spark, data_dir, serving_release.cleaner)
    )
    return promotion.train_and_promote_candidate(workspace, serving_release, split_df)


def multiclass_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multiclass naive Bayes on article subjects and predict a subject for every article."""
    examples, vectorizer = inputs.build_corpus_features(spark, data_dir)
    labelled_df = examples.withColumn(
        "class", F.nullif(F.trim(F.lower("subject")), F.lit(""))
    )
    predictions = predict_classes(labelled_df, vectorizer.width, ARTICLE_KEY)
    return predictions.withColumnRenamed("predicted_class", "predicted_subject")


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reuse the pipeline to fit a ``toxic`` classifier on labelled documents and score all rows."""
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("toxic", "label")
    cleaned_df = (
        inputs.cleaner(spark, data_dir)
        .clean(inputs.load_texts(spark, data_dir, "documents"), F.col("text"))
        .join(labels.filter(F.col("label").isin(FAKE, REAL)), "doc_id", "left")
        .withColumn("trained", F.col("label").isNotNull() & (F.col("clean_text") != ""))
    )
    documents = materialize(cleaned_df.drop("text"), "documents")
    vectorizer = Vectorizer.fit(documents.filter("trained"))
    examples = vectorizer.transform(documents)
    model = NaiveBayes().fit(examples.filter("trained"), vectorizer.width)
    return score(examples, model).select(
        "doc_id",
        "trained",
        "margin",
        probability(F.col("margin")).alias("probability"),
        "predicted",
    )
