"""Quality filtering based on distribution divergence.

Prose in a given language has a stable distribution of character classes and of that language's
most common words. Menus, all-caps text, symbol noise and word lists do not. Both histograms of a
document are compared with the language profile by Jensen-Shannon distance, which ranges from 0
(identical) to 1 (disjoint).

For a language without a profile, letter and word frequencies cannot separate prose from junk. Such
text is compared with generic prose distributions of vowels, capitals, digits and symbols instead.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.cluster import repartition_if_needed
from newsgauge.functions.arrays import count_pairs
from newsgauge.llm.text_stats import BASE_FIELDS, compute_base_statistics
from newsgauge.llm.texts import (
    CHARACTER_CLASSES,
    EncodedWords,
    count_character_classes,
    iter_slices,
)

UNDETERMINED_LANGUAGE = "und"

# Typical counts per thousand characters, for scripts with and without spaces between words. The
# bins are vowels, consonants, and the character classes from 'capital' onward.
PROSE_CHAR_DISTRIBUTIONS = (
    (320, 480, 15, 2, 158, 20, 5, 0, 0),
    (360, 540, 2, 5, 20, 3, 70, 0, 0),
)
_VOWEL_SHARE = 0.4

_DIVERGENCE_FIELDS = (
    "reference_lang string, char_distance double, word_distance double, shape_distance double, "
    "kept boolean"
)
_COUNT_FIELDS = "lang string, kind string, item string, count long"
_MAX_REFERENCE_SYMBOLS_PER_WORD = 0.1


@dataclass(frozen=True)
class LanguageProfile:
    """Character class and common word counts for one language, over ``n_words`` words."""

    lang: str
    n_words: int
    classes: dict[str, int]
    common_words: dict[str, int]


@dataclass(frozen=True)
class DivergenceThresholds:
    """Maximum allowed distances, and the text lengths below which a check is skipped.

    Short texts diverge from their language by chance, so the expected sampling noise for the text's
    length is subtracted first. The character and word thresholds each apply in full when the other
    distance is zero; a text that diverges in both must fall within the ellipse they define. The
    distance to the nearest of ``PROSE_CHAR_DISTRIBUTIONS`` is checked independently.
    """

    max_char_distance: float = 0.27
    max_word_distance: float = 0.32
    max_shape_distance: float = 0.18
    min_chars: int = 150
    min_words: int = 25


def fit_profiles(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    common_words: int = 32,
    min_words: int = 1000,
    max_languages: int = 256,
) -> list[LanguageProfile]:
    """Compute the reference histograms of each language over the whole corpus.

    Texts that fail the base rules, have too many symbols or fail the prose distribution check are
    excluded, so junk never becomes a reference. Tag case and subtags are ignored ('en-US' is 'en'),
    and a null or empty tag is 'und'. Every language with at least ``min_words`` gets a profile.
    Profiles are sent to every task, so exceeding ``max_languages`` raises a ``ValueError``.
    """
    rank_window = Window.partitionBy("lang", "kind").orderBy(F.desc("count"), "item")

    def collect_histogram(kind: str, size: int) -> Column:
        is_top_item = (F.col("kind") == kind) & (F.col("rank") <= size)
        return F.map_from_entries(
            F.collect_list(F.when(is_top_item, F.struct("item", "count")))
        )

    profiles = (
        repartition_if_needed(
            docs.select(
                F.col(text).alias("text"), _normalize_language(lang).alias("lang")
            )
        )
        .mapInArrow(_count_batches, _COUNT_FIELDS)
        .groupBy("lang", "kind", "item")
        .agg(F.sum("count").alias("count"))
        # Spark applies this limit before the shuffle too, so no task gets a whole vocabulary.
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= max(common_words, len(CHARACTER_CLASSES)))
        .groupBy("lang")
        .agg(
            F.max(F.when(F.col("kind") == "total", F.col("count"))).alias("n_words"),
            collect_histogram("class", len(CHARACTER_CLASSES)).alias("classes"),
            collect_histogram("word", common_words).alias("common_words"),
        )
        .filter(F.col("n_words") >= min_words)
        .orderBy(F.desc("n_words"), "lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(profiles) > max_languages:
        raise ValueError(
            f"over {max_languages:,} languages need a profile; raise max_languages"
        )
    return [LanguageProfile(**row.asDict()) for row in profiles]


def measure_divergence(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: DivergenceThresholds = DivergenceThresholds(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the id, base statistics, distances and ``kept`` flag for each input row.

    A text is compared with its nearest profile, ``reference_lang``, so a wrong or missing language
    tag is not penalized; ties go to the earlier profile. It is kept if it passes the base rules and
    both thresholds. A distance is null, and its check skipped, if the text is too short or there
    are no profiles. A text that matches no profile may be in another language if its ``lang`` is
    null or has no profile. It is then kept only if ``shape_distance`` is within its threshold.

    Texts are never truncated. Null and empty texts have no words and fail the base rules. Duplicate
    rows get identical results, empty input gives empty output, and other columns are ignored.
    """
    metrics = _divergence_column(
        F.col(text), _normalize_language(lang), profiles, thresholds
    ).alias("verdict")
    input_df = repartition_if_needed(docs.select(id_column, text, lang))
    scored_df = input_df.select(F.col(id_column).alias("id"), metrics)
    return scored_df.select(F.col("id").alias(id_column), "verdict.*")


def drop_divergent(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: DivergenceThresholds = DivergenceThresholds(),
    *,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the rows that ``measure_divergence`` marks as kept, with all columns unchanged."""
    return repartition_if_needed(docs).filter(
        _divergence_column(
            F.col(text), _normalize_language(lang), profiles, thresholds
        )["kept"]
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row of counts to a reference histogram."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected = reference / reference.sum()
    divergence = (
        _entropy((observed + expected) / 2)
        - (_entropy(observed) + _entropy(expected)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _normalize_words(words: EncodedWords) -> pa.Array:
    """Lowercase the distinct words and strip their leading and trailing punctuation."""
    return pc.ascii_trim(pc.utf8_lower(words.distinct), string.punctuation)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset, texts in iter_slices(batch["text"]):
            yield from _count_by_language(
                texts, batch["lang"].slice(offset, len(texts)).dictionary_encode()
            )


def _count_by_language(
    texts: pa.Array, langs: pa.DictionaryArray
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        kind: str, codes: np.ndarray, items: pa.Array, counts: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            langs.dictionary.take(codes),
            pa.repeat(kind, len(codes)),
            items,
            counts,
        ]
        return pa.record_batch(columns, names=["lang", "kind", "item", "count"])

    words = EncodedWords(texts)
    lang_codes = langs.indices.to_numpy().astype(np.int64)
    base_stats = compute_base_statistics(texts, words)
    has_few_symbols = (
        base_stats["n_symbols"] <= _MAX_REFERENCE_SYMBOLS_PER_WORD * words.counts
    )
    classes = count_character_classes(texts)
    is_valid = (
        has_few_symbols
        & ~base_stats["base_failed"]
        & _check_prose_distribution(classes, DivergenceThresholds())[1]
    )

    terms = _normalize_words(words).dictionary_encode()
    word_mask = is_valid[words.rows]
    term_codes = terms.indices.to_numpy()[words.codes[word_mask]]
    codes, term_codes, counts = count_pairs(
        lang_codes[words.rows[word_mask]], term_codes
    )
    items = terms.dictionary.take(term_codes)
    yield build_batch("word", codes, items, counts).filter(pc.not_equal(items, ""))

    totals = np.zeros((len(langs.dictionary), 1 + len(CHARACTER_CLASSES)), np.int64)
    np.add.at(
        totals, lang_codes[is_valid], np.column_stack([words.counts, classes])[is_valid]
    )
    yield build_batch(
        "total", np.arange(len(totals)), pa.repeat("", len(totals)), totals[:, 0]
    )
    codes, classes = np.nonzero(totals[:, 1:])
    yield build_batch(
        "class",
        codes,
        pa.array(CHARACTER_CLASSES).take(classes),
        totals[codes, classes + 1],
    )


def _normalize_language(lang: str) -> Column:
    primary_subtag = F.regexp_substr(
        F.lower(F.col(lang).cast("string")), F.lit(r"[^\s_-]+")
    )
    return F.coalesce(primary_subtag, F.lit(UNDETERMINED_LANGUAGE))


def _divergence_column(
    text: Column,
    language: Column,
    profiles: Sequence[LanguageProfile],
    thresholds: DivergenceThresholds,
) -> Column:
    @F.arrow_udf(f"{BASE_FIELDS}, {_DIVERGENCE_FIELDS}")
    def divergence(texts: pa.Array, has_profile: pa.Array) -> pa.Array:
        flags = np.asarray(has_profile)
        chunks = (
            (chunk, flags[offset : offset + len(chunk)])
            for offset, chunk in iter_slices(texts)
        )
        return pa.concat_arrays(
            [_compute_divergence(*chunk, profiles, thresholds) for chunk in chunks]
        )

    profiled_langs = {profile.lang for profile in profiles} - {UNDETERMINED_LANGUAGE}
    return divergence(text, language.isin(sorted(profiled_langs)))


def _compute_divergence(
    texts: pa.Array,
    has_profile: np.ndarray,
    profiles: Sequence[LanguageProfile],
    thresholds: DivergenceThresholds,
) -> pa.StructArray:
    words = EncodedWords(texts)
    classes = count_character_classes(texts)
    terms = _normalize_words(words)
    n_chars = classes.sum(axis=1)

    nearest_lang = np.full(len(texts), None, object)
    word_bins = np.ones(len(texts))
    best_char_dist, best_word_dist = np.full((2, len(texts)), np.inf)
    for profile in profiles:
        expected = np.array(
            [profile.classes.get(name, 0) for name in CHARACTER_CLASSES]
        )
        char_dist = jensen_shannon_distance(classes, expected)
        word_dist = _word_distance(words, terms, profile)
        is_closer = char_dist + word_dist < best_char_dist + best_word_dist
        nearest_lang[is_closer], word_bins[is_closer] = (
            profile.lang,
            len(profile.common_words) + 1,
        )
        best_char_dist[is_closer], best_word_dist[is_closer] = (
            char_dist[is_closer],
            word_dist[is_closer],
        )

    skip_chars = (n_chars < max(thresholds.min_chars, 1)) | (not profiles)
    skip_words = (words.counts < max(thresholds.min_words, 1)) | (not profiles)
    char_excess = np.where(
        skip_chars,
        0,
        _subtract_sampling_noise(best_char_dist, len(CHARACTER_CLASSES), n_chars),
    )
    word_excess = np.where(
        skip_words, 0, _subtract_sampling_noise(best_word_dist, word_bins, words.counts)
    )
    outlier_score = np.hypot(
        char_excess / thresholds.max_char_distance,
        word_excess / thresholds.max_word_distance,
    )
    matches_profile = (outlier_score <= 1) & bool(profiles)
    shape_dist, is_prose = _check_prose_distribution(classes, thresholds)

    fields = compute_base_statistics(texts, words)
    fields |= {
        "reference_lang": pa.array(
            nearest_lang, pa.string(), mask=skip_chars & skip_words
        ),
        "char_distance": pa.array(best_char_dist, mask=skip_chars),
        "word_distance": pa.array(best_word_dist, mask=skip_words),
        "shape_distance": pa.array(
            shape_dist, mask=n_chars < max(thresholds.min_chars, 1)
        ),
        "kept": (matches_profile | is_prose & ~has_profile) & ~fields["base_failed"],
    }
    return pa.record_batch(fields).to_struct_array()


def _check_prose_distribution(
    classes: np.ndarray, thresholds: DivergenceThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distance to the nearest prose distribution, and whether it passes."""
    vowels, consonants, non_ascii, *other_classes = classes.T
    # Count letters outside a-z as vowels or consonants, whichever is underrepresented.
    letters = vowels + consonants + non_ascii
    vowels = np.clip(_VOWEL_SHARE * letters, vowels, vowels + non_ascii)
    histograms = np.column_stack([vowels, letters - vowels, *other_classes])
    n_chars = classes.sum(axis=1)
    distance = np.min(
        [
            jensen_shannon_distance(histograms, np.array(ref))
            for ref in PROSE_CHAR_DISTRIBUTIONS
        ],
        0,
    )
    within_threshold = (
        _subtract_sampling_noise(distance, histograms.shape[1], n_chars)
        <= thresholds.max_shape_distance
    )
    return distance, within_threshold | (n_chars < thresholds.min_chars)


def _word_distance(
    words: EncodedWords, terms: pa.Array, profile: LanguageProfile
) -> np.ndarray:
    """Return each text's distance to the profile, with a bin per common word and one for the rest."""
    vocabulary = sorted(profile.common_words)
    counts = [profile.common_words[word] for word in vocabulary]
    expected = np.array([*counts, profile.n_words - sum(counts)])
    bins = (
        pc.index_in(terms, pa.array(vocabulary, pa.string()))
        .fill_null(len(vocabulary))
        .to_numpy()
    )
    flat_indices = words.rows * len(expected) + bins[words.codes]
    observed = np.bincount(flat_indices, minlength=len(words.counts) * len(expected))
    return jensen_shannon_distance(observed.reshape(-1, len(expected)), expected)


def _subtract_sampling_noise(
    distance: np.ndarray, n_bins: np.ndarray | int, n_samples: np.ndarray
) -> np.ndarray:
    """Correct a distance for expected sampling noise, using the chi-squared approximation."""
    expected_noise = (n_bins - 1) / (8 * np.log(2) * np.maximum(n_samples, 1))
    return np.sqrt(np.maximum(distance**2 - expected_noise, 0))
