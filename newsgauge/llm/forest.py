"""A binary random forest, trained with MLlib and evaluated with SQL CASE expressions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.llm import frames

# Smaller classes are oversampled so that they are represented in every bootstrap sample.
_MIN_CLASS_ROWS = 64


class SplitNode(NamedTuple):
    """An internal tree node. Leaves are represented by their prediction, 0.0 or 1.0."""

    feature: int
    threshold: float
    at_most: SplitNode | float
    above: SplitNode | float


@dataclass(frozen=True)
class Forest:
    """An ensemble of decision trees over a numeric feature array."""

    trees: tuple[SplitNode | float, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        *,
        max_per_class: int = 5000,
        trees: int = 25,
        depth: int = 9,
        seed: int = 42,
    ) -> Forest:
        """Train on ``label`` (0 or 1) and the ``features`` array, with balanced class weights.

        Examples are deduplicated, then deterministically sampled to at most ``max_per_class`` rows
        per class. Raises ``ValueError`` if either class has no examples.
        """
        with frames.phases(examples.sparkSession) as scratch:
            deduped = scratch.store(
                examples.select("label", "features").distinct(), "examples"
            )
            sort_keys = [F.xxhash64("features", F.lit(seed)), "features"]
            negatives, positives = (
                deduped.filter(F.col("label") == label)
                .orderBy(*sort_keys)
                .limit(max_per_class)
                for label in (0, 1)
            )
            sample = (
                negatives.union(positives)
                .repartition(1)
                .sortWithinPartitions("label", *sort_keys)
            )
            sample = scratch.store(sample, "sample")
            class_counts = dict(sample.groupBy("label").count().collect())
            if len(class_counts) < 2:
                raise ValueError("a forest needs examples of both classes")

            class_size = F.when(F.col("label") == 1, class_counts[1]).otherwise(
                class_counts[0]
            )
            num_copies = F.ceil(_MIN_CLASS_ROWS / class_size)
            train_df = sample.select(
                "label",
                array_to_vector(F.col("features")).alias("features"),
                (1 / (class_size * num_copies)).alias("weight"),
                F.explode(F.sequence(F.lit(1), num_copies)),
            )
            classifier = RandomForestClassifier(
                numTrees=trees, maxDepth=depth, seed=seed, weightCol="weight"
            )
            return cls.of_model(classifier.fit(train_df))

    @classmethod
    def of_model(cls, model: RandomForestClassificationModel) -> Forest:
        """Build a forest from an MLlib model trained on continuous features."""
        tree_dumps = (tree.toDebugString.splitlines()[1:] for tree in model.trees)
        return cls(tuple(_parse_tree(map(str.split, lines)) for lines in tree_dumps))

    @classmethod
    def of_lists(cls, trees: list) -> Forest:
        """Build a forest from ``trees`` deserialized from JSON as nested lists."""

        def to_node(value: list | float) -> SplitNode | float:
            return (
                SplitNode(*value[:2], *map(to_node, value[2:]))
                if isinstance(value, list)
                else value
            )

        return cls(tuple(map(to_node, trees)))

    def votes(self, examples: str) -> Column:
        """Return the fraction of trees predicting 1 for each feature array in the named column."""
        vote_sum_sql = " + ".join(map(_tree_to_case_sql, self.trees))
        return F.expr(
            f"transform({examples}, features -> ({vote_sum_sql}) / {len(self.trees)})"
        )


def _parse_tree(lines: Iterator[list[str]]) -> SplitNode | float:
    """Parse tokenized lines such as ``If (feature 3 <= 0.5)``, ``Else`` and ``Predict: 1.0``."""
    tokens = next(lines)
    if tokens[0] == "Predict:":
        return float(tokens[1])
    left = _parse_tree(lines)
    _ = next(lines)
    right = _parse_tree(lines)
    return SplitNode(int(tokens[2]), float(tokens[4].rstrip(")")), left, right)


def _tree_to_case_sql(tree: SplitNode | float) -> str:
    if not isinstance(tree, SplitNode):
        return f"{tree:.0f}"
    left_sql = _tree_to_case_sql(tree.at_most)
    right_sql = _tree_to_case_sql(tree.above)
    condition = f"features[{tree.feature:d}] <= {float(tree.threshold)!r}D"
    return f"CASE WHEN {condition} THEN {left_sql} ELSE {right_sql} END"
