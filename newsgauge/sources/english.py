"""Default English word lists for users who do not supply their own tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.operators.lexicon import WordLists
from newsgauge.sources.tables import SCHEMAS

# Two changes align Spark's English stop words with NLTK's: keep these modal verbs in the text, and
# drop the stems left when negations such as "wouldn't" are split at the apostrophe.
RETAINED_MODALS = ("cannot", "could", "ought", "would")
NEGATION_STEMS = (
    "ain aren couldn didn doesn hadn hasn haven isn mightn mustn needn shan shouldn wasn weren won "
    "wouldn"
).split()


def load_english_word_lists(spark: SparkSession, wordnet_dir: str | None) -> WordLists:
    """Load English stop words, and noun lemmas from a WordNet database directory.

    The directory must contain ``index.noun`` and ``noun.exc``. Pass None to disable lemmatization.
    """
    default_stop_words = set(StopWordsRemover.loadDefaultStopWords("english"))
    words = sorted(default_stop_words.difference(RETAINED_MODALS).union(NEGATION_STEMS))
    stop_words = spark.createDataFrame(pa.table({"word": words}))
    if wordnet_dir is None:
        return WordLists(
            stop_words,
            spark.createDataFrame([], SCHEMAS["noun_lemmas"]),
            spark.createDataFrame([], SCHEMAS["lemma_exceptions"]),
        )

    fields = F.col("fields")
    base_forms = F.explode(F.slice(fields, 2, F.size(fields)))
    return WordLists(
        stop_words,
        _read_wordnet_entries(spark, f"{wordnet_dir}/index.noun").select(
            fields[0].alias("lemma")
        ),
        _read_wordnet_entries(spark, f"{wordnet_dir}/noun.exc").select(
            fields[0].alias("form"), base_forms.alias("lemma")
        ),
    )


def _read_wordnet_entries(spark: SparkSession, path: str) -> DataFrame:
    """Split each line into space-separated fields, skipping the indented licence notice."""
    lines = spark.read.text(path).filter(F.col("value").rlike(r"^\S"))
    return lines.select(F.split(F.rtrim("value"), " ").alias("fields"))
