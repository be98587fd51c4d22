"""Predefined corpus jobs. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.cluster import materialize, create_table_dir
from newsgauge.llm.divergence import fit_profiles, measure_divergence
from newsgauge.llm.exact_dedup import find_exact_duplicates
from newsgauge.llm.host_reputation import classify_urls
from newsgauge.llm.line_quality import LineQualityModel
from newsgauge.llm.near_dedup import find_near_duplicates
from newsgauge.llm.packing import pack_documents
from newsgauge.llm.passage_dedup import remove_repeated_passages
from newsgauge.llm.piece_encoding import encode_pieces
from newsgauge.llm.piece_model import PieceModel
from newsgauge.llm.secret_scan import SecretScanner
from newsgauge.llm.sharding import assign_shards, compute_shard, write_shards
from newsgauge.llm.shingles import ShingleSimilarity
from newsgauge.llm.token_alignment import align_tokens, count_links, score_links
from newsgauge.llm.urls import UrlRule
from newsgauge.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
NUM_SHARDS = 8
PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# A page's URL path ends with the id of its document.
_DOC_ID_PATTERN = r"/(\d+)(?:\.html?|/)?(?:[?#]|\z)"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``pages`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by the longest matching rule, falling back to host reputation.

    A page is bad if its document is labelled toxic or low quality. Pages whose URL references no
    labelled document do not contribute to host reputation, but are still classified.
    """
    doc_id = (
        F.regexp_extract("url", _DOC_ID_PATTERN, 1).try_cast("bigint").alias("doc_id")
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", doc_id)
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.bool_or(is_bad).alias("is_bad"))
    pages_with_doc_id = pages.filter(F.col("doc_id").isNotNull()).join(
        doc_labels, "doc_id", "left"
    )
    pages_without_doc_id = pages.filter(F.col("doc_id").isNull())
    classified = classify_urls(
        pages_with_doc_id.unionByName(pages_without_doc_id, allowMissingColumns=True),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on the base rules and its distance from its language profile."""
    docs = read_corpus_table(spark, data_dir, "documents")
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    distance_cols = ["char_distance", "word_distance", "shape_distance"]
    return measure_divergence(docs, fit_profiles(docs)).select(
        "doc_id", *base_cols, "kept", "reference_lang", *distance_cols
    )


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by line quality, holding out a third of the ids from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = LineQualityModel.fit(docs, train_labels).score(docs)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("line_scores").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and mask the secrets in each document, using its ``source`` as the path.

    The tables contain no reviewed findings, so the random forest is trained on the built-in
    examples and heuristically labelled candidates.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    scanner = SecretScanner.for_corpus(docs, path="source")
    return scanner.scan(docs, path="source").select(
        "doc_id",
        "n_candidates",
        F.size("secrets").alias("n_secrets"),
        "secrets",
        "text",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the pieces with checksums."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards by id and return a manifest of the written rows.

    ``grown_shard`` is the shard that the document would be assigned to with nine shards.
    """
    assigned = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    )
    path = f"{create_table_dir(spark, 'shards')}/rows"
    write_shards(assigned, path)
    written = spark.read.schema(assigned.schema).parquet(path)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        compute_shard(F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalized text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs).withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 85% of their three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, ShingleSimilarity(words=3, threshold=0.85))


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and verify that the ids decode back to its text."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, model, verify=True).withColumn("n_tokens", F.size("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "removed_words", "passages", "text"
    )


def aligned_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the alignment links.

    Alignment groups are reported as a SHA-256 digest, which is empty for documents without tokens.
    """
    tokenizer_paths = (
        tokenizer_file(name, tokenizer_dir) for name in (PACKING_TOKENIZER, PIECE_MODEL)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(docs, *tokenizer_paths, ["groups", "links"]).withColumn(
        "groups_sha256", digest
    )
    aligned = materialize(aligned.drop("groups"), "aligned-tokens")
    base_cols = "doc_id", "n_a", "n_b", "n_groups", "n_links"
    scored = score_links(aligned, count_links(aligned))
    return scored.select(
        *base_cols, "n_best", "count_sum", "groups_sha256", "n_overlaps"
    )
