"""Estimators and transformers for per-slide scaling, log transform, dimensionality reduction, ICA and dense models."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasMaxIter, HasSeed
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pixelspark.functions.transforms import get_target_transform
from pixelspark.ml.base import FittedStage, VectorStage, param, with_vector_size
from pixelspark.models.dense import score_dense
from pixelspark.models.layers import Weights
from pixelspark.models.linear import least_squares
from pixelspark.models.reduction import (
    ReductionModel,
    ICAModel,
    check_method,
    fit_reduction,
    fit_ica,
)
from pixelspark.models.weights import load_weights, weights_to_df
from pixelspark.operators.lookup import drop_listed
from pixelspark.operators.moments import moments_of
from pixelspark.operators.scaling import fit_slide_scalers
from pixelspark.operators.splits import SEED
from pixelspark.operators.vectors import Vectors
from pixelspark.session import checkpoint_df
from pixelspark.sources.fitted import record_from_df, record_to_df


class _ScalerMixin(VectorStage):
    slideCol = param(
        "slideCol", "column that names each row's slide", TypeConverters.toString
    )
    fitNewSlides = param(
        "fitNewSlides",
        "whether unknown slides are scaled by their own rows, or else dropped",
        TypeConverters.toBoolean,
    )
    defaults = {"slideCol": "run", "fitNewSlides": True}

    def _scalers(self, vectors: Vectors) -> DataFrame:
        slide_col = col(self.getOrDefault("slideCol")).alias("run")
        return checkpoint_df(
            fit_slide_scalers(
                vectors.with_rows(lambda df: df.select(slide_col, "_vector"))
            )
        )


class SlideScaler(_ScalerMixin, Estimator):
    """Computes the population standard deviation of finite values per slide and channel, falling back to 1."""

    def _fit(self, dataset: DataFrame) -> SlideScalerModel:
        vectors = self._vectors(dataset)
        return self._copyValues(
            SlideScalerModel(self._scalers(vectors), width=vectors.width)
        )


class SlideScalerModel(_ScalerMixin, FittedStage):
    """Divides vectors by the fitted ``(run, scales)``, which stay in a DataFrame regardless of the number of slides.

    Rows with a null slide are dropped. An unseen slide must be passed in full, as its scales are fitted on its rows.
    """

    width = param("width", "number of channels", TypeConverters.toInt)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectors = self._vectors(dataset, self.getOrDefault("width"))
        slide_col = self.getOrDefault("slideCol")
        scalers_df = self.to_table()
        if self.getOrDefault("fitNewSlides"):
            known_slides_df = scalers_df.select("run")
            unseen = vectors.with_rows(
                lambda df: drop_listed(
                    df.dropna(subset=slide_col), slide_col, known_slides_df
                )
            )
            if not unseen.rows.isEmpty():
                scalers_df = scalers_df.union(
                    self._scalers(unseen).select(*scalers_df.columns)
                )
        return self._output(
            vectors.combine(
                scalers_df.toDF(slide_col, "_scales"), vectors.width, np.divide
            )
        )

    def to_table(self) -> DataFrame:
        return self.learnt.select("run", "scales")

    @staticmethod
    def from_table(df: DataFrame) -> DataFrame:
        return df


class Logarithm(VectorStage, Transformer):
    """Applies ``ln(1 + value)`` element-wise and drops rows with any non-finite result."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._output(self._vectors(dataset).map(np.log1p).finite())


class _ProjectionMixin(FittedStage):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._output(
            self.learnt.apply(self._vectors(dataset, len(self.learnt.centre)).finite())
        )

    def to_table(self) -> DataFrame:
        return record_to_df(SparkSession.active(), self.learnt)


class _ReducerMixin(VectorStage):
    method = param(
        "method", "'pca' to centre the rows, or 'svd' not to", TypeConverters.toString
    )
    k = param(
        "k",
        "number of components; all are taken where there are fewer",
        TypeConverters.toInt,
    )
    defaults = {"method": "svd", "k": 32}


class Reducer(_ReducerMixin, Estimator):
    """Fits PCA or truncated SVD in a single pass, ignoring rows with non-finite values."""

    def _fit(self, dataset: DataFrame) -> ReducerModel:
        check_method(method := self.getOrDefault("method"))
        vectors = self._vectors(dataset).finite()
        reduction = fit_reduction(
            moments_of(vectors), method, min(self.getOrDefault("k"), vectors.width)
        )
        return self._copyValues(ReducerModel(reduction))


class ReducerModel(_ReducerMixin, _ProjectionMixin):
    """Projects vectors with a fitted `ReductionModel`, dropping rows with non-finite values."""

    @staticmethod
    def from_table(df: DataFrame) -> ReductionModel:
        return record_from_df(df, ReductionModel)


class _UnmixerMixin(VectorStage, HasMaxIter, HasSeed):
    idCol = param(
        "idCol",
        "whole-number column that fixes the order in which rows are summed",
        TypeConverters.toString,
    )
    defaults = {"idCol": "pixel_id", "maxIter": 200, "seed": SEED}


class Unmixer(_UnmixerMixin, Estimator):
    """Fits ICA with as many components as input features, ignoring rows with non-finite values."""

    def _fit(self, dataset: DataFrame) -> UnmixerModel:
        id_col = col(self.getOrDefault("idCol")).cast("long").alias("pixel_id")
        vectors = (
            self._vectors(dataset)
            .with_rows(lambda df: checkpoint_df(df.select(id_col, "_vector")))
            .finite()
        )
        moments = moments_of(vectors)
        width = vectors.width
        identity = ReductionModel(
            moments.n,
            np.zeros(width),
            np.eye(width),
            moments.mean,
            moments.covariance,
            0.0,
        )
        return self._copyValues(
            UnmixerModel(fit_ica(vectors, identity, self.getMaxIter(), self.getSeed()))
        )


class UnmixerModel(_UnmixerMixin, _ProjectionMixin):
    """Applies a fitted `ICAModel`, dropping rows with non-finite values."""

    @staticmethod
    def from_table(df: DataFrame) -> ICAModel:
        return record_from_df(df, ICAModel)


class _PredictorMixin(VectorStage):
    targetTransform = param(
        "targetTransform",
        "'sqrt', 'log' or 'none': the scale learnt on",
        TypeConverters.toString,
    )
    defaults = {"outputCol": "prediction", "targetTransform": "none"}


class LeastSquares(_PredictorMixin, HasLabelCol, Estimator):
    """Fits exact minimum-norm least squares to the transformed label, ignoring rows with non-finite values."""

    def _fit(self, dataset: DataFrame) -> DenseModel:
        target = get_target_transform(self.getOrDefault("targetTransform")).forward(
            self.getLabelCol()
        )
        model = least_squares(
            moments_of(self._vectors(dataset).append(target).finite())
        )
        return self._copyValues(DenseModel(model.to_weights()))


class DenseModel(_PredictorMixin, FittedStage):
    """Predicts with the fitted `Weights` of one or more dense layers, then inverts the target transform.

    Rows with non-finite values are dropped.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        transform = get_target_transform(self.getOrDefault("targetTransform"))
        predictions_df = score_dense(
            self._vectors(dataset, len(self.learnt[0])).finite(),
            self.learnt,
            output_col,
        )
        return predictions_df.withColumn(output_col, transform.inverse(output_col))

    def to_table(self) -> DataFrame:
        return weights_to_df(SparkSession.active(), "dense", self.learnt).coalesce(1)

    @staticmethod
    def from_table(df: DataFrame) -> Weights:
        return load_weights(df, "dense")


class AsVector(VectorStage, Transformer):
    """Converts arrays without nulls to MLlib vectors."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectors = self._vectors(dataset)
        output_col = self.getOutputCol()
        converted_df = vectors.rows.withColumn(
            output_col, array_to_vector("_vector")
        ).drop("_vector")
        return with_vector_size(converted_df, output_col, vectors.width)
