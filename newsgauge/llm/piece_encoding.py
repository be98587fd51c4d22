"""Corpus-scale SentencePiece encoding and decoding.

Each distinct word in the corpus is segmented through the lattice once. Texts are stored in blocks,
dictionary-encoded against each block's own word list, so word occurrences are never exploded into
rows. Piece ids for the most common words reach the blocks through a size-bounded broadcast, and
those for all other words through a join.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from newsgauge.cluster import (
    collect_bounded,
    materialize,
    parallelism,
    session_settings,
    repartition_if_needed,
    create_table_dir,
)
from newsgauge.llm import frames
from newsgauge.llm.piece_lattice import segment_words
from newsgauge.llm.piece_model import PieceModel, PieceDecoder
from newsgauge.llm.piece_words import WordSplitter
from newsgauge.llm.texts import sizes_to_offsets, iter_slices

_BLOCK_BYTES = 8 * 1024 * 1024
# Longer words are never broadcast, so capping the word count also caps the broadcast size.
_MAX_BROADCAST_WORD_BYTES = 32
# This many word lattices fit in task memory, so grouping their edges avoids sort-based aggregation.
_WORDS_PER_TASK = 5000
_IN_MEMORY_AGG_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 6000
}


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    *,
    text: str = "text",
    verify: bool = False,
    max_broadcast_words: int = 500_000,
) -> DataFrame:
    """Replace the text column with ``ids``, an array of piece ids.

    The ids match SentencePiece's output, including for arbitrarily long runs without whitespace.

    Texts of any length are encoded in full, and null or empty texts yield an empty array. Every
    input row is returned, including duplicates, and empty input gives empty output. Other columns
    pass through unless their names collide with an added column. The session needs permission to
    create a table.

    With ``verify``, the ids are also decoded, and ``round_trip`` indicates whether the result
    matches the original text.
    """
    spark = docs.sparkSession
    packed_df = frames.pack_row(repartition_if_needed(docs), F.col(text).alias("text"))
    # Replace the text with its checksum inside the pass-through row struct.
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    packed_df = packed_df.withColumn("row", F.col("row").withField(text, checksum))

    with frames.phases(spark) as scratch:
        blocks = _write_bucketed_blocks(_split_into_blocks(packed_df, model.splitter()))
        word_counts = (
            blocks.select(F.explode("words").alias("word")).groupBy("word").count()
        )
        word_counts = scratch.store(word_counts, "words")
        min_count, num_words = _compute_broadcast_threshold(
            word_counts, max_broadcast_words
        )
        num_partitions = max(
            num_words // _WORDS_PER_TASK + 1, spark.sparkContext.defaultParallelism
        )
        with session_settings(spark, _IN_MEMORY_AGG_CONF):
            lexicon = segment_words(
                word_counts.repartition(num_partitions, "word"), model
            )
            lexicon = scratch.store(lexicon, "lexicon")

        is_common = (F.col("count") >= min_count) & (
            F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
        )
        common_words = lexicon.filter(is_common).select("word", "ids")
        common_words = collect_bounded(
            common_words, max_broadcast_words, "widespread words"
        )
        common_words = spark.sparkContext.broadcast(common_words)
        rare_lexicon = lexicon.filter(~is_common)
        rare_ids = (
            _find_rare_words(blocks, common_words)
            .join(rare_lexicon, "word")
            .select("block", "code", "ids")
        )
        rare_ids = materialize(rare_ids, "rare-words")

    decoder = model.speller()

    def assemble_block(block: pa.Table, rare_words: pa.Table) -> pa.Table:
        encoded = _assemble_block_ids(block, common_words.value, rare_words)
        return _with_round_trip(encoded, text, decoder) if verify else encoded

    schema = StructType([packed_df.schema["row"]]).add("ids", ArrayType(IntegerType()))
    schema = schema.add("round_trip", "boolean") if verify else schema
    cogrouped = blocks.groupBy("block").cogroup(rare_ids.groupBy("block"))
    encoded = cogrouped.applyInArrow(assemble_block, schema.toNullable())
    return frames.unpack_row(encoded, *schema.names[1:]).drop(text)


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text, returning null for null input.

    The result equals the normalized input text, with U+2581 treated as a space. Control and unknown
    ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = model.speller()

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(id_lists.is_valid(), decoder.spell(id_lists), None)

    return F.make_valid_utf8(decode(ids).cast("string"))


def _split_into_blocks(df: DataFrame, splitter: WordSplitter) -> DataFrame:
    """Return one row per block: its ``rows``, their ``sizes`` in words, ``words`` and ``codes``."""
    schema = (
        StructType()
        .add("block", "long")
        .add("rows", ArrayType(df.schema["row"].dataType))
    )
    schema.add("sizes", ArrayType(IntegerType())).add("words", ArrayType(StringType()))
    schema.add("codes", "binary")

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start_row, texts in iter_slices(batch["text"], _BLOCK_BYTES):
                sizes, codes, words = splitter.split(texts)
                codes, words = _pack_codes(codes, words)
                list_columns = [batch["row"].slice(start_row, len(texts)), sizes, words]
                list_columns = [
                    pa.ListArray.from_arrays([0, len(items)], items)
                    for items in list_columns
                ]
                block_id += 1
                yield pa.record_batch(
                    [[block_id], *list_columns, [codes]], names=schema.names
                )

    return df.mapInArrow(emit_blocks, schema)


def _pack_codes(codes: np.ndarray, words: pa.Array) -> tuple[bytes, pa.Array]:
    """Renumber words by descending frequency and byte-shuffle the codes for better compression."""
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    renumbered = np.argsort(frequency_order).astype("<u4")[codes]
    return renumbered.view(np.uint8).reshape(-1, 4).T.tobytes(), words.take(
        frequency_order
    )


def _unpack_codes(packed: pa.Buffer) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _write_bucketed_blocks(blocks: DataFrame) -> DataFrame:
    """Write the blocks to a bucketed table so the later cogroup does not shuffle them."""
    spark = blocks.sparkSession
    table_name = f"newsgauge_blocks_{uuid.uuid4().hex}"
    path = f"{create_table_dir(spark, 'word-blocks')}/rows"
    writer = blocks.write.bucketBy(min(parallelism(spark), 100_000), "block")
    writer.saveAsTable(table_name, format="parquet", path=path, compression="zstd")
    try:
        return spark.table(table_name).select("*")
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _compute_broadcast_threshold(
    word_counts: DataFrame, max_words: int
) -> tuple[int, int]:
    """Return a block-count threshold met by at most ``max_words`` words, and the vocabulary size."""
    histogram = word_counts.groupBy(F.length(F.bin("count")).alias("bits")).agg(
        F.count("*")
    )
    min_count, num_words = 1, 0
    for bits, bin_count in sorted(histogram.collect(), reverse=True):
        num_words += bin_count
        if num_words > max_words:
            min_count = max(min_count, 2**bits)
    return min_count, num_words


def _find_rare_words(blocks: DataFrame, common_words: Broadcast[pa.Table]) -> DataFrame:
    """Return the words in each block that are missing from the broadcast lookup table."""

    def emit_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, words in zip(batch["block"], batch["words"]):
                is_rare = np.ones(len(words), bool)
                common_codes = pc.index_in(
                    common_words.value["word"], words.values
                ).drop_null()
                is_rare[common_codes.to_numpy()] = False
                codes = np.flatnonzero(is_rare).astype(np.int32)
                columns = [
                    pa.repeat(block_id, len(codes)),
                    codes,
                    words.values.take(codes),
                ]
                yield pa.record_batch(columns, names=["block", "code", "word"])

    return blocks.select("block", "words").mapInArrow(
        emit_rare_words, "block long, code int, word string"
    )


def _assemble_block_ids(
    block: pa.Table, common_words: pa.Table, rare_words: pa.Table
) -> pa.Table:
    """Look up the piece ids of a block's words and concatenate them in order for each text."""
    rows, sizes, words = (block[name][0].values for name in ("rows", "sizes", "words"))
    codes = pc.index_in(common_words["word"], words)
    tables = [
        pa.table({"code": codes, "ids": common_words["ids"]}).drop_null(),
        rare_words,
    ]
    schema = pa.schema({"code": pa.int32(), "ids": pa.list_(pa.int32())})
    lexicon = pa.concat_tables(
        table.select(schema.names).cast(schema) for table in tables
    )
    ids_by_code = lexicon.sort_by("code")["ids"].combine_chunks()

    ordered_ids = ids_by_code.take(_unpack_codes(block["codes"][0].as_buffer()))
    offsets = ordered_ids.offsets.take(sizes_to_offsets(sizes.to_numpy()))
    return pa.table(
        {"row": rows, "ids": pa.ListArray.from_arrays(offsets, ordered_ids.values)}
    )


def _with_round_trip(
    encoded: pa.Table, checksum_field: str, decoder: PieceDecoder
) -> pa.Table:
    decoded_batches = (
        decoder.spell(batch["ids"]) for batch in encoded.to_batches(max_chunksize=256)
    )
    checksums = [
        zlib.crc32(text) for batch in decoded_batches for text in batch.to_pylist()
    ]
    checksum_matches = pc.equal(
        pc.struct_field(encoded["row"], [checksum_field]), pa.array(checksums)
    )
    return encoded.append_column("round_trip", checksum_matches)
