"""Jobs that compute term counts, vocabularies and TF-IDF features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.cluster import releasing_tables
from newsgauge.functions.text import lowercase, strip_accents
from newsgauge.operators import monitoring, profiling, sketches, vocabulary
from newsgauge.operators.corpus import ARTICLE_KEY
from newsgauge.plans import inputs
from newsgauge.sources.feature_store import FeatureSet, load_features, save_features
from newsgauge.sources.releases import read_release
from newsgauge.workflow import steps
from newsgauge.workflow.workspace import Workspace


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unigram and bigram in each cleaned article."""
    counts = vocabulary.term_counts(F.col("clean_text"))
    return inputs.load_corpus(spark, data_dir).select(*ARTICLE_KEY, F.inline(counts))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50,000 most frequent unigrams and bigrams found in 3 or more articles, with IDF."""
    return vocabulary.fit_vocabulary(inputs.load_corpus(spark, data_dir))


def trigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a larger vocabulary of unigrams, bigrams and trigrams, capped at 100,000 terms."""
    return vocabulary.fit_vocabulary(
        inputs.load_corpus(spark, data_dir), vocabulary.TRIGRAMS
    )


def raw_text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary on raw documents in any language, lowercased and with accents stripped."""
    normalized_text = strip_accents(lowercase(F.col("text"))).alias("clean_text")
    return vocabulary.fit_vocabulary(
        inputs.load_texts(spark, data_dir, "documents").select(normalized_text)
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved vocabulary with one refitted on the current articles."""
    release = read_release(spark, data_dir, models=())
    corpus = inputs.materialize_corpus(spark, data_dir, release.cleaner)
    return monitoring.vocabulary_drift(corpus, release.vectorizer)


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct unigram, bigram and trigram counts to help choose the vocabulary size."""
    return sketches.estimate_distinct_terms(
        inputs.load_corpus(spark, data_dir), max_words=3
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that account for at least 1 in 20,000 occurrences, without counting rare terms."""
    return sketches.estimate_frequent_terms(inputs.load_corpus(spark, data_dir))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2-normalized TF-IDF weight of each vocabulary term in each article."""
    examples, vectorizer = inputs.build_corpus_features(spark, data_dir)
    return vectorizer.term_weights(examples).select(*ARTICLE_KEY, "term", "weight")


def matrix_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train and test matrices' columns and rows per class, to size a training job."""
    examples, vectorizer = inputs.build_split_features(spark, data_dir)
    return profiling.compute_matrix_shapes(examples, vectorizer.width)


@releasing_tables()
def vectorize_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the corpus, fit TF-IDF on the training split, and save and return both splits."""
    examples, vectorizer = steps.vectorize_corpus(
        Workspace(spark, output_dir), inputs.materialize_corpus(spark, data_dir)
    )
    return examples.select(
        *ARTICLE_KEY,
        "split",
        F.lit(vectorizer.width).alias("vocabulary_size"),
        vectorizer.term_names(F.col("features.term_ids")).alias("terms"),
        "features.weights",
    )


@releasing_tables()
def feature_store_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the corpus as a sparse matrix, overwrite it in place, and summarize each reloaded row."""
    path = Workspace(spark, output_dir).features_path
    examples, vectorizer = inputs.build_corpus_features(spark, data_dir)
    features = FeatureSet(examples.select(*ARTICLE_KEY, "features"), vectorizer)
    save_features(features, path)
    save_features(load_features(spark, path), path)

    reloaded = load_features(spark, path)
    return reloaded.examples.select(
        *ARTICLE_KEY,
        F.lit(reloaded.vectorizer.width).alias("width"),
        "features.term_ids",
        F.size("features.term_ids").alias("nonzeros"),
        F.aggregate("features.weights", F.lit(0.0), lambda acc, x: acc + x).alias(
            "weight_sum"
        ),
    )
