"""Base classes for pipeline stages: input and output columns, vector size metadata and persistence.

Stages are saved in MLlib's layout: the class and parameters as JSON in ``metadata``, and the fitted state as a Parquet
table in ``data``. ``PipelineModel.load`` can therefore read pipelines that mix these stages with MLlib's.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from typing import Any, ClassVar

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReader,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from pixelspark.functions.values import quote_identifier
from pixelspark.operators.vectors import Vectors


def param(name: str, doc: str, type_converter: Callable[[Any], Any]) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


def with_vector_size(df: DataFrame, column: str, width: int) -> DataFrame:
    """Store the vector size in MLlib's column metadata, so that later stages need not read a row to infer it."""
    return df.withMetadata(column, {"ml_attr": {"num_attrs": width}})


class VectorStage(
    HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for stages on a vector column. Keyword arguments override the class-level ``defaults``."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            **{"inputCol": "features", "outputCol": "features"} | self.defaults
        )
        self._set(**params)

    def _vectors(self, df: DataFrame, expected_width: int | None = None) -> Vectors:
        """Read the input array or MLlib vector column. Raise if its width is known not to be ``expected_width``."""
        field = df.schema[self.getInputCol()]
        input_col = col(quote_identifier(field.name))
        array_col = (
            vector_to_array(input_col)
            if field.dataType == VectorUDT()
            else input_col.cast("array<double>")
        )
        width = field.metadata.get("ml_attr", {}).get("num_attrs", expected_width)
        if width is None:
            (width,) = df.filter(array_col.isNotNull()).select(
                size(array_col)
            ).first() or (1,)
        if expected_width not in (None, width):
            raise ValueError(
                f"{type(self).__name__} expects {expected_width} inputs, the vectors have {width}"
            )
        return Vectors.of(
            df.withColumn("_vector", array_col).drop(self.getOutputCol()),
            "_vector",
            width,
        )

    def _output(self, vectors: Vectors) -> DataFrame:
        return with_vector_size(
            vectors.to_frame(self.getOutputCol()), self.getOutputCol(), vectors.width
        )


class FittedStage(VectorStage, Model):
    """Base class for models whose fitted state, ``learnt``, is serialized to and from a DataFrame."""

    def __init__(self, learnt: Any = None, **params: Any):
        super().__init__(**params)
        self.learnt = learnt

    @abstractmethod
    def to_table(self) -> DataFrame: ...

    @staticmethod
    @abstractmethod
    def from_table(df: DataFrame) -> Any: ...

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.to_table().write.parquet(f"{path}/data")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> FittedStage:
        stage = super().load(path)
        if not isinstance(stage, self.cls):
            raise TypeError(
                f"{path} holds a {type(stage).__name__}, not a {self.cls.__name__}"
            )
        stage.learnt = stage.from_table(self.sparkSession.read.parquet(f"{path}/data"))
        return stage
