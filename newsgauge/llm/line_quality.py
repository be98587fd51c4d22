"""A quality classifier that labels each line good or bad with a conditional random field (CRF).

A line's label depends on its own features and on the features and labels of the adjacent lines.
A document's score is the expected fraction of its characters that are in good lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import repartition_if_needed
from newsgauge.functions.arrays import count_pairs, unflatten
from newsgauge.llm import texts as arrays
from newsgauge.llm.chain_crf import ChainCrf

_NUM_LINE_FEATURES = len(arrays.CHARACTER_CLASSES) + 8
_SHORT_WORD_LENGTH = 3


@dataclass(frozen=True)
class LineQualityModel:
    """A fitted line-level quality classifier."""

    crf: ChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        id_column: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        max_documents: int = 4000,
        max_lines: int = 250,
    ) -> LineQualityModel:
        """Train on documents labelled 1 (good) or 0 (bad); other labels and null ids are ignored.

        The model is fitted on a deterministic sample of at most ``max_documents`` whole documents
        of at most ``max_lines`` lines each. Lines inherit their document's label. Some documents
        are concatenated so that the model also sees label transitions within a sequence. If there
        are no labelled lines, the model predicts a probability of 0.5 for every line.
        """
        sort_keys = [F.xxhash64("id"), "id", "label"]
        sampled_labels = (
            labels.select(
                F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")
            )
            .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
            .distinct()
            .orderBy(*sort_keys)
            .limit(max_documents)
        )

        @F.arrow_udf("array<float>")
        def extract_features(texts: pa.Array) -> pa.Array:
            return arrays.map_slices(_features_per_text, texts)

        sample = (
            docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(sampled_labels), "id")
            .select("id", "label", extract_features("text").alias("features"))
            .filter(F.size("features").between(1, max_lines * _NUM_LINE_FEATURES))
            .orderBy(*sort_keys, "features")
            .limit(max_documents)
            .toArrow()
        )
        doc_features = sample["features"].combine_chunks()
        features = doc_features.flatten().to_numpy().reshape(-1, _NUM_LINE_FEATURES)
        line_counts = doc_features.value_lengths().to_numpy() // _NUM_LINE_FEATURES
        doc_indices = np.repeat(np.arange(len(line_counts)), line_counts)
        starts = _starts(2 * doc_indices // 3)
        line_labels = sample["label"].to_numpy()[doc_indices]
        return cls(
            ChainCrf.fit(_add_neighbour_features(features, starts), line_labels, starts)
        )

    def score(
        self, docs: DataFrame, *, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the id, ``score`` and ``line_scores`` for each input row.

        ``line_scores`` holds the probability that each non-blank line is good; texts are never
        truncated. ``score`` is their mean weighted by line length, or 0 for null, empty and blank
        texts. Scores depend only on the text. Duplicate rows get identical results, empty input
        yields empty output, and other columns are ignored.
        """

        @F.arrow_udf("score double, line_scores array<double>")
        def line_quality(texts: pa.Array) -> pa.Array:
            return arrays.map_slices(self._score, texts)

        scored = repartition_if_needed(docs.select(id_column, text)).select(
            F.col(id_column).alias("id"), line_quality(text).alias("quality")
        )
        return scored.select(F.col("id").alias(id_column), "quality.*")

    def _score(self, texts: pa.Array) -> pa.StructArray:
        rows, lines = arrays.split_nonblank_lines(texts)
        starts = _starts(rows)
        features = _add_neighbour_features(extract_line_features(rows, lines), starts)
        line_probs = np.clip(self.crf.marginals(features, starts).states, 0, 1)

        line_lengths = pc.utf8_length(lines).to_numpy()
        doc_lengths = np.maximum(np.bincount(rows, line_lengths, len(texts)), 1)
        scores = np.bincount(rows, line_lengths * line_probs, len(texts)) / doc_lengths
        fields = {
            "score": scores,
            "line_scores": unflatten(rows, pa.array(line_probs), len(texts)),
        }
        return pa.record_batch(fields).to_struct_array()


def extract_line_features(rows: np.ndarray, lines: pa.Array) -> np.ndarray:
    """Extract language-agnostic character, length, repetition and line-ending features."""
    words = arrays.EncodedWords(lines)
    class_counts = arrays.count_character_classes(lines)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    distinct_counts = np.bincount(
        count_pairs(words.rows, words.codes)[0], minlength=len(lines)
    )
    repeats_previous_word = ~_starts(words.rows) & ~_starts(words.codes)
    last_character = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines), -1)
    features = [
        np.sqrt(class_counts / class_counts.sum(axis=1, keepdims=True)),
        np.log(words.counts) / 4,
        np.log(words.per_text(word_lengths) / words.counts) / 2,
        words.per_text(word_lengths <= _SHORT_WORD_LENGTH) / words.counts,
        1 - distinct_counts / words.counts,
        np.log(words.counts / distinct_counts) / 2,
        words.per_text(repeats_previous_word) / words.counts,
        arrays.count_prior_occurrences(rows, lines) > 0,
        pc.is_in(last_character, pa.array(list(".?!\"'"))).to_numpy(
            zero_copy_only=False
        ),
    ]
    return np.column_stack(features).astype(np.float32)


def _features_per_text(texts: pa.Array) -> pa.ListArray:
    rows, lines = arrays.split_nonblank_lines(texts)
    values = pa.array(extract_line_features(rows, lines).ravel())
    return unflatten(np.repeat(rows, _NUM_LINE_FEATURES), values, len(texts))


def _starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values, which must be non-negative."""
    return np.diff(values, prepend=-1) != 0


def _add_neighbour_features(features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, using the line's own at sequence boundaries."""
    ends = np.roll(starts, -1)
    index = np.arange(len(starts))
    prev_features = features[index - ~starts]
    next_features = features[index + ~ends]
    return np.column_stack(
        [features, prev_features, next_features, starts, ends, np.ones(len(starts))]
    )
