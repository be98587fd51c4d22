"""Pack documents into training sequences in space-filling-curve order.

Documents are sorted along a Hilbert curve over their projected word counts, concatenated, and
split every ``sequence_length`` tokens. Adjacent documents in a sequence therefore tend to share a
language and vocabulary, and only the final sequence needs padding.

Token ids are stored as binary values of packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsgauge.cluster import materialize, repartition_if_needed
from newsgauge.llm import texts as arrays
from newsgauge.llm.hilbert import HilbertOrdering
from newsgauge.llm.token_ids import WordwiseEncoder
from newsgauge.operators.ranking import assign_range_buckets, exclusive_cumsum

ID_BYTES = 4

# Duplicates share a curve key, so an id hash breaks ties. Key and hash together still fit a double.
_NUM_TIE_BREAKERS = 2**16
_SLICE_BYTES = 4 * 1024 * 1024


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    sequence_length: int = 1024,
    end_id: int = 0,
    curve: HilbertOrdering = HilbertOrdering(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document chunk in a sequence.

    Each document is tokenized in full and terminated with ``end_id``; ``doc_tokens`` counts both.
    A chunk's ``ids`` are the ``length`` tokens from document position ``start``, placed at
    ``offset`` in sequence ``sequence_id``. Each row also has the document's id and ``curve_key``.
    The result is independent of partitioning. The tokenizer file is read on the driver and
    broadcast to the executors.

    A null or empty text yields only ``end_id``. Ties on the key are broken by a hash of the id.
    Duplicate rows and rows with a null id are all packed. Empty input gives empty output, and other
    columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    input_df = repartition_if_needed(
        docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    )
    encoded = materialize(
        _encode_documents(input_df, tokenizer_file, end_id, curve), "token-ids"
    )

    doc_start = F.col("position")
    seq_len = F.lit(sequence_length)
    doc_end = doc_start + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *(F.call_function("div", pos, seq_len) for pos in (doc_start, doc_end - 1))
    )
    sequence_start = F.col("sequence_id") * seq_len
    chunk_start = F.greatest(doc_start, sequence_start)
    start = chunk_start - doc_start
    length = F.least(doc_end, sequence_start + seq_len) - chunk_start
    ids = F.substring(
        "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return (
        _with_token_offsets(encoded)
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            F.col("id").alias(id_column),
            start.alias("start"),
            length.alias("length"),
            ids.alias("ids"),
            "doc_tokens",
            "sequence_id",
            (chunk_start - sequence_start).alias("offset"),
            "curve_key",
        )
    )


def assemble_sequences(
    chunks: DataFrame, *, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, padded ``ids`` and chunk ``offsets``."""
    pad = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    concatenated_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, sequence_length * ID_BYTES, pad).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _encode_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, curve: HilbertOrdering
) -> DataFrame:
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    schema = StructType([docs.schema["id"]])
    schema.add("curve_key", "long").add("doc_tokens", "long").add("ids", "binary")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers cache broadcast values, so the encoder's word cache persists across tasks.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = WordwiseEncoder(
                tokenizer_bc.value["definition"]
            )
        encoder = tokenizer_bc.value["encoder"]
        projection = curve.projection()
        for batch in batches:
            for start_row, texts in arrays.iter_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
                offsets += np.arange(len(offsets))
                columns = [
                    batch["id"].slice(start_row, len(texts)),
                    curve.keys(texts, projection),
                    np.diff(offsets),
                    arrays.from_bytes(ids, ID_BYTES * offsets, pa.binary()),
                ]
                yield pa.record_batch(columns, names=schema.names)

    return docs.mapInArrow(encode_batches, schema)


def _with_token_offsets(encoded: DataFrame) -> DataFrame:
    """Range-partition by curve key and add ``position``, the token count of all preceding documents."""
    sort_key = F.col("curve_key") * _NUM_TIE_BREAKERS + F.pmod(
        F.xxhash64("id"), F.lit(_NUM_TIE_BREAKERS)
    )
    keyed = encoded.withColumn("place", sort_key.cast("double"))
    bucketed, num_buckets = assign_range_buckets(
        keyed, "place", F.col("doc_tokens") * ID_BYTES
    )

    # The global window sees one row per bucket, and ``assign_range_buckets`` bounds their number.
    bucket_totals = bucketed.groupBy("bucket").agg(F.sum("doc_tokens").alias("tokens"))
    bucket_offset = exclusive_cumsum(F.col("tokens"), Window.orderBy("bucket")).alias(
        "earlier"
    )
    bucket_window = Window.partitionBy("bucket").orderBy("place", "id", "ids")
    return (
        bucketed.repartitionById(num_buckets, "bucket")
        .withColumn("within", exclusive_cumsum(F.col("doc_tokens"), bucket_window))
        .join(F.broadcast(bucket_totals.select("bucket", bucket_offset)), "bucket")
        .withColumn("position", F.col("earlier") + F.col("within"))
    )
