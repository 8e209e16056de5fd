"""Optional preprocessing of network inputs: per-slide scaling, log transform, dimensionality reduction and ICA."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from pixelspark.models.reduction import ReductionModel, ICAModel, check_method
from pixelspark.operators.lookup import drop_listed
from pixelspark.operators.scaling import fit_slide_scalers, scale_by_slide
from pixelspark.operators.vectors import Vectors
from pixelspark.sources.fitted import (
    ReductionCache,
    fingerprint,
    load_record,
    save_record,
)
from pixelspark.sources.results import Results
from pixelspark.sources.tables import SCHEMAS

# Artefacts that `PreparationConfig.fit` may save alongside a model.
SAVED_PARTS = ("scalers", "reduction", "unmixing")


@dataclass(frozen=True)
class PreparationConfig:
    """Preprocessing options. Rows with non-finite values after scaling and the log transform are always dropped.

    Fitted scalers and reductions are cached in the ``study`` directory, keyed by a data fingerprint, for reuse by all
    runs on that data. Those used to train a model are also saved alongside its weights in ``model_store`` for scoring.
    """

    scale: bool = False
    log: bool = False
    components: int | None = None
    method: str | None = None
    ica: bool = False
    ica_iterations: int = 200

    def __post_init__(self) -> None:
        if self.components is not None:
            check_method(self.method)

    @property
    def name(self) -> str:
        return f"{self.components}_{self.method}" + ("_ica" if self.ica else "")

    def fit(
        self,
        vectors: Vectors,
        study: Results,
        model_store: Results,
        scalers: DataFrame | None = None,
    ) -> Vectors:
        """Preprocess training vectors, fitting any step not supplied as ``scalers`` or cached in ``study``."""
        scaler_dfs = [] if scalers is None else [scalers]
        data_fingerprint = (
            fingerprint(vectors.rows, *scaler_dfs)
            if self.scale or self.components
            else ""
        )
        if self.scale:
            if scalers is None:
                name = f"slide_scalers/{data_fingerprint}"
                scalers = (
                    study.read(name)
                    if study.has(name)
                    else study.write(name, fit_slide_scalers(vectors))
                )
            vectors = scale_by_slide(
                vectors, model_store.write("scalers", scalers.select("run", "scales"))
            )
        vectors = self._logged(vectors)
        if self.components is None:
            return vectors
        cache = ReductionCache(study)
        cache_key = fingerprint(label=repr((data_fingerprint, self.scale, self.log)))
        reduction, _ = cache.reduction(vectors, cache_key, self.method, self.components)
        reduced = save_record(model_store, "reduction", reduction).apply(vectors)
        if not self.ica:
            return reduced
        ica_model = cache.unmixing(
            vectors, cache_key, self.method, reduction, self.ica_iterations
        )
        return save_record(model_store, "unmixing", ica_model).apply(reduced)

    def apply(
        self, vectors: Vectors, model_store: Results, results: Results
    ) -> Vectors:
        """Preprocess vectors for a trained model. Fits scalers for unseen slides only, saved as ``new_scalers``."""
        if self.scale:
            scalers = saved_scalers(model_store)
            unseen_vectors = vectors.with_rows(
                lambda df: drop_listed(df, "run", scalers.select("run"))
            )
            new_scalers = results.write(
                "new_scalers", fit_slide_scalers(unseen_vectors)
            )
            vectors = scale_by_slide(
                vectors, scalers.union(new_scalers.select(*scalers.columns))
            )
        vectors = self._logged(vectors)
        if self.components is None:
            return vectors
        reduced = load_record(model_store, "reduction", ReductionModel).apply(vectors)
        return (
            load_record(model_store, "unmixing", ICAModel).apply(reduced)
            if self.ica
            else reduced
        )

    def _logged(self, vectors: Vectors) -> Vectors:
        return (vectors.map(np.log1p) if self.log else vectors).finite()


def saved_scalers(model_store: Results) -> DataFrame:
    return model_store.read("scalers", SCHEMAS["saved_scalers"])


ALL_STEPS = PreparationConfig(
    scale=True, log=True, components=32, method="svd", ica=True
)
