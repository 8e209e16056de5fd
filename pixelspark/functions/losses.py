"""Per-row training losses as column expressions, for evaluating stored predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p, when


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflowing for any finite input."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def sigmoid(logit: Column) -> Column:
    return exp(-softplus(-logit))


def huber(error: Column, delta: Column | float) -> Column:
    """Compute the Huber loss: half the squared error up to ``delta``, linear beyond it."""
    abs_error = F.abs(error)
    return when(abs_error <= delta, abs_error * abs_error / 2).otherwise(
        delta * (abs_error - delta / 2)
    )


def focal(logit: Column, label: Column, gamma: float = 2.0) -> Column:
    """Compute the focal loss ``-(1 - q)^gamma * ln(q)`` for true-class probability ``q``, without class weights."""
    wrong_class_logit = when(label == 1, -logit).otherwise(logit)
    return F.pow(sigmoid(wrong_class_logit), gamma) * softplus(wrong_class_logit)
