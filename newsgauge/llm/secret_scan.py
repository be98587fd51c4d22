"""Secret scanning with a random forest false-positive filter, using only built-in Spark functions.

Broad regexes match every long token and every value assigned to a credential. Most candidates are
long words, numbers, digests or placeholders, so a forest trained on labelled findings separates
them from real secrets. Scanning and redaction are row-level operations, so no text is shuffled.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.cluster import ScratchSpace, repartition_if_needed
from newsgauge.llm import frames
from newsgauge.llm import secret_candidates as candidates
from newsgauge.llm.forest import Forest
from newsgauge.llm.secret_examples import generate_example_lines
from newsgauge.sources import files

MASK = "[SECRET]"

_FINDING_COLUMNS = ["value", "before", "after", "path", "is_secret"]


def fit_dictionary(
    docs: DataFrame, *, text: str = "text", size: int = 2000
) -> tuple[str, ...]:
    """Return the corpus's ``size`` most frequent lowercase words of three to eight letters."""
    quantifier = f"{{{candidates.MIN_WORD_LETTERS},{candidates.MAX_WORD_LETTERS}}}"
    single_line_text = F.replace(F.col(text), F.lit("\n"), F.lit(" "))
    top_words_df = (
        repartition_if_needed(docs.select(text))
        .select(F.explode(F.split(single_line_text, " ")).alias("word"))
        .filter(F.octet_length("word") <= candidates.MAX_WORD_LETTERS)
        .filter(F.col("word").rlike(rf"\A[a-z]{quantifier}\z"))
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(size)
    )
    return tuple(row.word for row in top_words_df.collect())


def find_candidates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Return one row per candidate for review: id, ``value``, ``before``, ``after`` and ``path``.

    ``is_secret`` is set by heuristics for clear cases, such as a known key format or a
    placeholder, and is null otherwise.
    """
    candidates_df = _with_candidates(docs, text, path)
    # An inner explode would make Spark add a pre-filter that evaluates the regexes a second time.
    candidate = F.explode_outer("candidates").alias("found")
    return (
        candidates_df.select(F.col("row")[id_column].alias("id"), candidate)
        .filter(F.col("found").isNotNull())
        .select(F.col("id").alias(id_column), "found.*")
        .withColumn(
            "is_secret", candidates.heuristic_label(F.col("value"), F.col("before"))
        )
    )


@dataclass(frozen=True)
class SecretScanner:
    """Secret classifier built from a word dictionary and a random forest.

    A candidate is a secret if the fraction of trees voting for it is at least ``threshold``.
    """

    dictionary: tuple[str, ...]
    forest: Forest
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: tuple[str, ...],
        *,
        max_per_class: int = 5000,
    ) -> SecretScanner:
        """Train on rows in the ``find_candidates`` schema whose ``is_secret`` is not null.

        Uses at most ``max_per_class`` examples of each class (secret and false positive).
        Raises ``ValueError`` unless both classes are present.
        """
        candidate = F.struct("value", "before", "after", "path")
        training_df = findings.filter(F.col("is_secret").isNotNull()).select(
            F.col("is_secret").cast("int").alias("label"),
            candidates.features(candidate, dictionary).alias("features"),
        )
        return cls(dictionary, Forest.fit(training_df, max_per_class=max_per_class))

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        reviewed: DataFrame | None = None,
        *,
        text: str = "text",
        path: str | None = None,
    ) -> SecretScanner:
        """Train on built-in examples, heuristically labelled findings and any reviewed findings.

        The built-in examples cover both classes, so this works for any corpus, even an empty one.
        """
        path_col = (F.col(path) if path else F.lit("")).alias("path")
        docs = docs.select(
            F.lit(0).alias("doc_id"), F.col(text).alias("text"), path_col
        )
        with ScratchSpace(docs.sparkSession) as scratch:
            lines = scratch.store(
                generate_example_lines(docs.sparkSession), "secret-examples"
            )
            examples = find_candidates(lines, id_column="secret", path="path")
            findings = examples.withColumn(
                "is_secret", F.col("secret").eqNullSafe(F.col("value"))
            )
            for extra_df in (find_candidates(docs, path="path"), reviewed):
                if extra_df is not None:
                    findings = findings.select(_FINDING_COLUMNS).union(
                        extra_df.select(_FINDING_COLUMNS)
                    )
            return cls.fit(findings, fit_dictionary(docs))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scanner to a new JSON file. The file contains no training findings."""
        fields = {"dictionary": self.dictionary, "threshold": self.threshold}
        files.write_text(spark, path, json.dumps(fields | {"trees": self.forest.trees}))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretScanner:
        """Load a scanner from a JSON file written by ``save``."""
        saved = json.loads(files.read_text(spark, path))
        return cls(
            tuple(saved["dictionary"]),
            Forest.of_lists(saved["trees"]),
            saved["threshold"],
        )

    def scan(
        self, docs: DataFrame, *, text: str = "text", path: str | None = None
    ) -> DataFrame:
        """Replace each secret in the text with ``MASK``, and add ``n_candidates`` and ``secrets``.

        ``secrets`` lists each secret's ``start`` (0-based character offset in the original text),
        ``length`` and ``score``. Texts of any length are scanned in full. Null and empty texts are
        unchanged and have no findings, and a null path is treated as empty. All rows are preserved,
        including duplicates, and empty input gives empty output. Other columns pass through unless
        their names collide with an added column.
        """
        features = F.transform(
            "candidates", lambda x: candidates.features(x, self.dictionary)
        )
        masked_values = F.zip_with(
            "values",
            "scores",
            lambda value, score: F.when(score >= self.threshold, MASK).otherwise(value),
        )
        segments = F.zip_with(
            "gaps", masked_values, lambda gap, value: F.concat_ws("", gap, value)
        )
        scanned_df = (
            _with_candidates(docs, text, path)
            .withColumn("described", features)
            .withColumn("scores", self.forest.votes("described"))
            .select(
                "row",
                F.when(
                    F.col("row")[text].isNotNull(), F.array_join(segments, "")
                ).alias(text),
                F.size("values").alias("n_candidates"),
                self._secrets().alias("secrets"),
            )
        )
        return frames.unpack_row(scanned_df, text, "n_candidates", "secrets")

    def redact(
        self, docs: DataFrame, *, text: str = "text", path: str | None = None
    ) -> DataFrame:
        """Mask the secrets detected by ``scan``, preserving the input rows and columns."""
        path_col = F.col(path) if path else F.lit("")
        packed_df = frames.pack_row(
            docs, F.col(text).alias("text"), path_col.alias("path")
        )
        masked_row = F.col("row").withField(text, F.col("text")).alias("row")
        return frames.unpack_row(self.scan(packed_df, path="path").select(masked_row))

    def _secrets(self) -> Column:
        """Build the ``secrets`` array, computing offsets with a Hillis-Steele prefix sum."""

        def prefix_sum_step(sums: Column, power: Column) -> Column:
            stride = F.call_function("shiftleft", F.lit(1), power)
            zero = F.lit(0)
            return F.transform(
                sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), zero)
            )

        def to_secret(part: Column) -> Column:
            length = F.length(part["values"]).alias("length")
            start = (part["ends"] - F.length(part["values"])).alias("start")
            return F.struct(start, length, part["scores"].alias("score"))

        sizes = F.zip_with(
            "gaps", "values", lambda gap, value: F.length(gap) + F.length(value)
        )
        powers = F.sequence(F.lit(0), F.length(F.bin(F.size("values"))) - 1)
        parts = F.arrays_zip(
            F.aggregate(powers, sizes, prefix_sum_step).alias("ends"),
            "values",
            "scores",
        )
        return F.transform(
            F.filter(parts, lambda part: part["scores"] >= self.threshold), to_secret
        )


def _with_candidates(docs: DataFrame, text: str, path: str | None) -> DataFrame:
    """Split each text into candidate ``values`` and the ``gaps`` around them."""
    content = F.coalesce(F.col(text), F.lit(""))
    path_col = F.col(path).cast("string") if path else F.lit("")
    gaps = F.when(
        F.size("values") > 0, F.split("content", candidates.CANDIDATE_PATTERN)
    )
    candidates_col = candidates.build_candidates(
        F.col("values"), F.col("gaps"), F.col("path")
    )
    return (
        frames.pack_row(
            repartition_if_needed(docs),
            content.alias("content"),
            path_col.alias("path"),
        )
        .withColumn(
            "values",
            F.regexp_extract_all("content", F.lit(candidates.CANDIDATE_PATTERN), 0),
        )
        .withColumn("gaps", gaps.otherwise(F.array("content")))
        .withColumn("candidates", candidates_col)
    )
