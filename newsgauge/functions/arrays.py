"""Vectorized helpers for the Arrow batches that Spark passes to a task.

Spark has no hash lookup or count inside an array. Exploding every token, joining and regrouping
would shuffle the whole corpus, so these per-document steps run on Arrow batches instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# A word is a run of at least two Unicode letters, numbers or underscores.
WORD_CHARACTERS = r"\p{L}\p{N}_"
MIN_WORD_CHARACTERS = 2

# Processing uses many times the input size in memory, so batches are sliced to this size.
_SLICE_BYTES = 2_500_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The vocabulary's words and, for each n-gram length, an index of term prefixes plus each prefix's
# term id (-1 if it is not a complete term). It uses no classes from this package, so executors can
# unpickle it without having the package installed.
TermIndex = tuple[pa.Array, list[tuple[pd.Index, np.ndarray]]]


def iter_slices(batch: pa.Array, table_bytes: int = 0) -> Iterator[pa.Array]:
    """Yield consecutive zero-copy slices of a few megabytes. A single row is never split.

    Slices may be as large as ``table_bytes``, the size of a lookup table re-indexed for each slice.
    """
    if len(batch) <= 1 or batch.nbytes <= max(_SLICE_BYTES, table_bytes):
        yield batch
    else:
        yield from iter_slices(batch[: len(batch) // 2], table_bytes)
        yield from iter_slices(batch[len(batch) // 2 :], table_bytes)


def map_slices(
    func: Callable[[pa.Array], pa.Array], batch: pa.Array, table_bytes: int = 0
) -> pa.Array:
    """Compute one value per row, slice by slice, so working memory is independent of batch size."""
    results = [func(batch_slice) for batch_slice in iter_slices(batch, table_bytes)]
    return results[0] if len(results) == 1 else pa.concat_arrays(results)


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list array and return each element's row index along with the elements."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def unflatten(row_ids: np.ndarray, values: pa.Array, row_count: int) -> pa.ListArray:
    """Rebuild a list array from the output of ``flatten``. ``row_ids`` must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(row_count + 1)), values
    )


def _extract_byte_runs(
    texts: pa.Array, predicate: Callable[[np.ndarray], np.ndarray], min_bytes: int
) -> pa.ListArray:
    """Extract each text's runs of at least ``min_bytes`` bytes that satisfy ``predicate``.

    The predicate must be false for a space.
    """
    if not len(texts):
        return pa.array([], pa.list_(pa.string()))
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )
    _, offsets_buffer, data_buffer = padded.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(padded) + 1)
    is_match = predicate(np.frombuffer(data_buffer, np.uint8, offsets[-1]))
    # Every text is padded with spaces, so segments alternate between non-matching and matching.
    edges = np.flatnonzero(np.append(True, is_match[1:] != is_match[:-1])).astype(
        np.int32
    )
    segments = pa.StringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges), data_buffer
    )
    run_ids = 2 * np.flatnonzero(edges[2::2] - edges[1::2] >= min_bytes) + 1
    return pa.ListArray.from_arrays(
        np.searchsorted(edges[run_ids], offsets), segments.take(run_ids)
    )


def _is_between(octets: np.ndarray, first: str, last: str) -> np.ndarray:
    return (octets >= ord(first)) & (octets <= ord(last))


def _is_word_byte(octets: np.ndarray) -> np.ndarray:
    is_letter = _is_between(octets, "a", "z") | _is_between(octets, "A", "Z")
    return is_letter | _is_between(octets, "0", "9") | (octets == ord("_"))


def extract_letter_runs(texts: pa.Array, min_letters: int) -> pa.ListArray:
    """Extract each text's runs of at least ``min_letters`` consecutive a-z characters."""
    return _extract_byte_runs(
        texts, lambda octets: _is_between(octets, "a", "z"), min_letters
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    texts = texts.cast(pa.string())
    # Fast path: cleaned texts are usually ASCII, so word boundaries can be found from raw bytes.
    if not pc.string_is_ascii(texts).false_count:
        return flatten(_extract_byte_runs(texts, _is_word_byte, MIN_WORD_CHARACTERS))
    normalized = pc.replace_substring_regex(texts, f"[^{WORD_CHARACTERS} ]+", " ")
    row_ids, words = flatten(pc.ascii_split_whitespace(normalized))
    is_word = pc.utf8_length(words).to_numpy() >= MIN_WORD_CHARACTERS
    return row_ids[is_word], words.filter(is_word)


def build_term_index(terms: pa.Array, max_words: int) -> TermIndex:
    """Build the prefix index used by ``find_terms`` for terms of up to ``max_words`` words."""
    term_words = pc.split_pattern(terms.cast(pa.string()), " ")
    encoded = term_words.flatten().dictionary_encode()
    words = encoded.dictionary
    word_codes = encoded.indices.to_numpy()
    lengths = term_words.value_lengths().fill_null(0).to_numpy()
    levels = []
    offsets = np.cumsum(lengths) - lengths
    codes = np.zeros(len(terms), np.int64)
    for depth in range(max(max_words, 1)):
        active_terms = np.flatnonzero(lengths > depth)
        prefix_keys = (
            codes[active_terms] * len(words) + word_codes[offsets[active_terms] + depth]
        )
        prefix_index = pd.Index(
            np.unique(prefix_keys) if depth else np.arange(len(words))
        )
        codes[active_terms] = prefix_index.get_indexer(prefix_keys)
        complete_terms = np.flatnonzero(lengths == depth + 1)
        unique_codes, first_indices = np.unique(
            codes[complete_terms], return_index=True
        )
        term_ids = np.full(len(prefix_index), -1, np.int32)
        term_ids[unique_codes] = complete_terms[first_indices]
        levels.append((prefix_index, term_ids))
    return words, levels


def find_terms(
    texts: pa.Array, index: TermIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and term id of each vocabulary match, and each row's total n-gram count.

    Only unigrams are looked up as strings. A longer n-gram is an integer pair (prefix code, last
    word code) and is extended only while it is a prefix of some term.
    """
    (row_ids, words), (vocab_words, levels) = _words(texts), index
    word_codes = pc.index_in(words, vocab_words).fill_null(-1).to_numpy()
    has_known_next = np.append(
        (row_ids[1:] == row_ids[:-1]) & (word_codes[1:] >= 0), False
    )
    ends = np.flatnonzero(word_codes >= 0)
    codes = word_codes[ends].astype(np.int64)
    matched_rows, matched_ids = [], []
    for depth, (prefix_index, term_ids) in enumerate(levels):
        if depth:
            extendable = np.flatnonzero(has_known_next[ends])
            ends = ends[extendable] + 1
            codes = prefix_index.get_indexer(
                codes[extendable] * len(vocab_words) + word_codes[ends]
            )
            prefix_matches = np.flatnonzero(codes >= 0)
            ends = ends[prefix_matches]
            codes = codes[prefix_matches]
        matched_rows.append(row_ids[ends])
        matched_ids.append(term_ids[codes])
    matched_rows = np.concatenate(matched_rows)
    matched_ids = np.concatenate(matched_ids)
    word_counts = np.diff(np.searchsorted(row_ids, np.arange(len(texts) + 1)))
    ngram_counts = sum(
        np.maximum(word_counts - depth, 0) for depth in range(len(levels))
    )
    return matched_rows[matched_ids >= 0], matched_ids[matched_ids >= 0], ngram_counts


def encode_terms(
    texts: pa.Array, max_words: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode all n-grams of 1 to ``max_words`` words as (row indices, codes, terms).

    Only unigrams are hashed as strings. Longer n-grams are compared as integer pairs, which takes
    half the time.
    """
    row_ids, words = _words(texts)
    encoded = words.dictionary_encode()
    word_codes = encoded.indices.to_numpy().astype(np.int64)
    has_next = np.append(row_ids[1:] == row_ids[:-1], False)

    ends, codes = np.arange(len(words)), word_codes
    all_rows = [row_ids]
    all_codes = [codes]
    terms = [encoded.dictionary]
    for _ in range(1, max_words):
        extendable = has_next[ends]
        ends = ends[extendable] + 1
        pairs, codes = np.unique(
            _pack_pairs(codes[extendable], word_codes[ends]), return_inverse=True
        )
        prefix, last = _unpack_pairs(pairs)
        all_rows.append(row_ids[ends])
        all_codes.append(codes + sum(map(len, terms)))
        terms.append(
            pc.binary_join_element_wise(
                terms[-1].take(prefix), terms[0].take(last), " "
            )
        )
    return np.concatenate(all_rows), np.concatenate(all_codes), pa.concat_arrays(terms)


def hash_terms_to_buckets(
    texts: pa.Array, max_words: int, num_buckets: int
) -> np.ndarray:
    """Return the hash bucket of every term occurrence. Buckets are stable across batches."""
    row_ids, words = _words(texts)
    ngram_buckets = _iter_ngram_buckets(
        row_ids, words.dictionary_encode(), max_words, num_buckets
    )
    return np.concatenate([buckets for _, buckets in ngram_buckets])


def encode_terms_in_buckets(
    texts: pa.Array, max_words: int, bucket_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array, int]:
    """Like ``encode_terms``, but only for terms in the buckets selected by ``bucket_mask``.

    Also returns the total number of term occurrences across all buckets.
    """
    row_ids, words = _words(texts)
    encoded = words.dictionary_encode()
    word_codes = encoded.indices.to_numpy()
    dictionary = encoded.dictionary
    all_rows = []
    all_codes = []
    terms = []
    occurrences = 0
    ngram_buckets = _iter_ngram_buckets(row_ids, encoded, max_words, len(bucket_mask))
    for length, (starts, buckets) in enumerate(ngram_buckets, start=1):
        selected = starts[bucket_mask[buckets]]
        codes, first_word_codes = pd.factorize(word_codes[selected])
        ngrams = dictionary.take(first_word_codes)
        for offset in range(1, length):
            codes, pairs = pd.factorize(
                codes * len(dictionary) + word_codes[selected + offset]
            )
            prefix, last = np.divmod(pairs, len(dictionary))
            ngrams = pc.binary_join_element_wise(
                ngrams.take(prefix), dictionary.take(last), " "
            )
        all_rows.append(row_ids[selected])
        all_codes.append(codes + sum(map(len, terms)))
        terms.append(ngrams)
        occurrences += len(starts)
    return (
        np.concatenate(all_rows),
        np.concatenate(all_codes),
        pa.concat_arrays(terms),
        occurrences,
    )


def _iter_ngram_buckets(
    row_ids: np.ndarray, encoded: pa.DictionaryArray, max_words: int, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and hash buckets for each n-gram length, without building strings."""
    dict_hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    hashes = word_hashes = dict_hashes.take(encoded.indices.to_numpy())
    for offset in range(max_words):
        starts = np.flatnonzero(row_ids[offset:] == row_ids[: len(hashes)])
        yield starts, ((hashes[starts] >> 32) * np.uint64(num_buckets) >> 32).view(
            np.int64
        )
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset + 1 :]


def count_pairs(
    row_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row index, code) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(_pack_pairs(row_ids, codes), return_counts=True)
    return *_unpack_pairs(pairs), counts


def _pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


class SparseFeatureBatch:
    """Sparse matrix view of a batch of ``features`` structs, with one row per document."""

    def __init__(self, features: pa.StructArray):
        term_ids = features.field("term_ids")
        self.sizes = term_ids.value_lengths().to_numpy()
        self.term_ids = term_ids.flatten().to_numpy().astype(np.intp)
        self.weights = features.field("weights").flatten().to_numpy()
        self._filled = self.sizes > 0
        self._starts = (np.cumsum(self.sizes) - self.sizes)[self._filled]

    def sum_per_document(self, term_values: np.ndarray) -> np.ndarray:
        """Return the dot product of each document's feature weights with ``term_values``."""
        sums = np.zeros(len(self.sizes))
        products = term_values.take(self.term_ids)
        products *= self.weights
        sums[self._filled] = np.add.reduceat(products, self._starts)
        return sums

    def add_per_term(self, doc_values: np.ndarray, totals: np.ndarray) -> None:
        """Add the product of ``doc_values`` and the feature matrix to ``totals`` in place.

        Both arrays have one row per model. Documents whose values are all 0 add negligible cost.
        """
        sizes = self.sizes
        term_ids = self.term_ids
        weights = self.weights
        is_nonzero = doc_values.any(axis=0)
        if 3 * is_nonzero.sum() < 2 * len(is_nonzero):
            entry_mask = np.repeat(is_nonzero, sizes)
            sizes = sizes[is_nonzero]
            term_ids = term_ids[entry_mask]
            weights = weights[entry_mask]
            doc_values = doc_values[:, is_nonzero]
        for model_values, model_totals in zip(doc_values, totals):
            contributions = np.repeat(model_values, sizes)
            contributions *= weights
            np.add.at(model_totals, term_ids, contributions)
