"""Preprocessing and model stages for ``pyspark.ml`` that can be chained in a ``Pipeline`` and saved in MLlib's format.

Stages read and write arrays of doubles, both in the ``features`` column by default, and pass through all other columns
whose names do not start with an underscore. Add `AsVector` at the end to feed a built-in MLlib model.
"""

from pixelspark.ml.stages import (
    AsVector,
    DenseModel,
    LeastSquares,
    Logarithm,
    Reducer,
    ReducerModel,
    SlideScaler,
    SlideScalerModel,
    Unmixer,
    UnmixerModel,
)

__all__ = [
    "AsVector",
    "DenseModel",
    "LeastSquares",
    "Logarithm",
    "Reducer",
    "ReducerModel",
    "SlideScaler",
    "SlideScalerModel",
    "Unmixer",
    "UnmixerModel",
]
