"""Column expressions for logits, probabilities and logistic loss."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, isnan, lit, log1p, rint, when

# Scores are rounded to six decimals for ranking, so floating-point noise does not affect the order.
SCORE_SCALE = 1e6


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def is_binary(label: Column) -> Column:
    """Check whether the label is 0 (not clicked) or 1 (clicked)."""
    return label.isin(0, 1)


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability with the logistic function."""
    return 1.0 / (1.0 + exp(-logit))


def logistic_loss(logit: Column, label: Column) -> Column:
    """Compute ``ln(1 + exp(logit)) - label * logit`` in a stable form that avoids overflow."""
    logit = logit.cast("double")
    return greatest(logit, lit(0.0)) - logit * label + log1p(exp(-F.abs(logit)))


def quantize_score(score: Column) -> Column:
    """Scale the score by :data:`SCORE_SCALE` and round it, for ranking and detecting ties."""
    return rint(score * SCORE_SCALE) + 0.0
