"""Invertible target transforms for training density models."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expm1, log1p, sqrt, when

from pixelspark.functions.values import ColumnOrName, as_column, is_finite


class TargetTransform(NamedTuple):
    """A column transform (``there``) and its inverse (``back``)."""

    there: Callable[[Column], Column]
    back: Callable[[Column], Column]

    def forward(self, density: ColumnOrName) -> Column:
        """Transform a density into the training target. Non-finite or out-of-domain values become null."""
        density = as_column(density)
        return when(is_finite(density), self.there(density))

    def inverse(self, output: ColumnOrName) -> Column:
        """Transform a model output back to a density, without clipping."""
        return self.back(as_column(output))


TARGET_TRANSFORMS = {
    "sqrt": TargetTransform(
        lambda density: when(density >= 0, sqrt(density)),
        lambda output: output * output,
    ),
    "log": TargetTransform(log1p, expm1),
    "none": TargetTransform(lambda density: density, lambda output: output),
}


def get_target_transform(name: str) -> TargetTransform:
    if name not in TARGET_TRANSFORMS:
        raise ValueError(
            f"unknown target transform {name!r}; choose from {', '.join(TARGET_TRANSFORMS)}"
        )
    return TARGET_TRANSFORMS[name]
