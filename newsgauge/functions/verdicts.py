"""Convert a model's margin to a predicted label, class name, confidence and probability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class labels, their display names, and the absolute margin at which confidence reaches 1.
FAKE, REAL = 0, 1
CLASS_NAMES = {FAKE: "FAKE", REAL: "REAL"}
FULL_CONFIDENCE_MARGIN = 3.0


def predicted_label(margin: Column) -> Column:
    """Return 1 for a positive margin, otherwise 0."""
    return (margin > 0).cast("int")


def class_name(label: Column) -> Column:
    """Map label 0 to 'FAKE', 1 to 'REAL' and any other value to null."""
    return F.when(label == FAKE, CLASS_NAMES[FAKE]).when(
        label == REAL, CLASS_NAMES[REAL]
    )


def confidence(margin: Column) -> Column:
    """Scale the distance from the decision boundary to [0, 1]. This is not a probability."""
    scaled = F.abs(margin) / FULL_CONFIDENCE_MARGIN
    return F.when(scaled > 1, 1.0).otherwise(scaled)


def probability(margin: Column) -> Column:
    """Return the probability of class 1 for models whose margin is the log-odds."""
    return 1 / (1 + F.exp(-margin))


def prediction_columns(margin: Column) -> dict[str, Column]:
    """Build the ``predicted``, ``verdict`` and ``confidence`` columns from a margin."""
    predicted = predicted_label(margin)
    return {
        "predicted": predicted,
        "verdict": class_name(predicted),
        "confidence": confidence(margin),
    }
