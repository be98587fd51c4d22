"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns, including extra columns of any name. All stages process
texts of any length without truncation and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.cluster import ScratchSpace, materialize, releasing_tables
from newsgauge.llm.divergence import drop_divergent, fit_profiles
from newsgauge.llm.exact_dedup import drop_exact_duplicates
from newsgauge.llm.near_dedup import drop_near_duplicates
from newsgauge.llm.packing import pack_documents
from newsgauge.llm.queries import PACKING_TOKENIZER, read_corpus_table, tokenizer_file
from newsgauge.llm.secret_scan import SecretScanner
from newsgauge.llm.shingles import ShingleSimilarity


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or unlike prose in any language.

    Null and empty texts are dropped. A null ``lang`` is treated as an unknown language, and nulls
    in other columns have no effect. Duplicate rows are either all kept or all dropped.
    """
    return drop_divergent(docs, fit_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the first.

    A null text is treated as empty. Duplicate rows are reduced to one, and nulls in other columns
    have no effect.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% overlap of five-word shingles).

    Rows with a null id or no words never match and are always kept. Rows that share an id are
    either all kept or all dropped.
    """
    return drop_near_duplicates(docs, ShingleSimilarity(words=5, threshold=0.8))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys, tokens and passwords, and recompute ``n_chars``. No documents are dropped.

    Null and empty texts are unchanged, duplicate rows are redacted identically, and a null
    ``source`` is treated as an empty path.
    """
    scanner = SecretScanner.for_corpus(docs, path="source")
    return scanner.redact(docs, path="source").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split their token ids into segments of 1,024-token sequences.

    A null or empty text produces only the end token. Duplicate rows and rows with a null id are all
    packed. Documents at the same position on the ordering curve are sorted by a hash of their id.
    """
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for name, stage in cleaning_stages:
            with releasing_tables():
                docs = scratch.store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
