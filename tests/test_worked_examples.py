"""Tests against hand-computed results on small synthetic tables, independent of the reference SQL queries."""

import math

import pyarrow as pa
import pytest

from pixelspark.cli import jobs
from tests.made_up import awkward_tables, write_tables

# By descending logit, the true labels are 1, then 0 and 1 (tied), then 0, then 1.
# The absolute errors on the square-root scale are 0.1, 0.2, 0, 0.1 and 0.2.
SCORED_PIXELS = {
    "density_cd8": [0.25, 0.0, 0.04, 0.01, 0.09, 1.0],
    "predicted": [0.16, 0.04, 0.04, 0.0, 0.25, 0.0],
    "logit": [2.0, 1.0, 1.0, 0.5, -1.0, 9.0],
    "defects": [False] * 5 + [True],
    "lesion": [True] * 6,
    "batch": ["a"] * 6,
}
PIXELS = {
    "run": ["a"] * 4,
    "x": [0, 4.9, 4, -1],
    "y": [1, 0, 0.5, 7],
    "density_cd8": [0.01, 0.03, 0.5, None],
}
# The plateau scheduler treats the first epoch as the best, but early stopping never selects it.
EPOCH_LOG = {
    "trial_id": [1] * 40,
    "epoch": range(40),
    "val_loss": [0.1, 0.9, 0.5] + [0.6] * 37,
}

LESION_FILTER = "subset = 'lesion'"
WORKED_EXAMPLES = [
    (
        "confusion_matrix",
        LESION_FILTER,
        "truth, decision, n",
        [(0, 0, 1), (0, 1, 1), (1, 0, 1), (1, 1, 2)],
    ),
    ("roc_auc", LESION_FILTER, "n_high, n_low, auc", [(3, 2, 3.5 / 6)]),
    (
        "roc_curve",
        LESION_FILTER,
        "fpr, tpr",
        [(0, 0), (0, 1 / 3), (1 / 2, 2 / 3), (1, 2 / 3), (1, 1)],
    ),
    (
        "precision_recall_curve",
        "true",
        "point, tp, fp",
        [(0, 3, 2), (1, 2, 2), (2, 2, 1), (3, 1, 0), (4, 0, 0)],
    ),
    (
        "break_even_threshold",
        "true",
        "threshold, recall, pr_auc",
        [(1, 2 / 3, (1 + 5 / 6 + 0.55) / 3)],
    ),
    (
        "classification_report",
        f"{LESION_FILTER} AND line = 'High'",
        "precision, recall, f1, support",
        [(1, 1 / 3, 1 / 2, 3)],
    ),
    (
        "regression_errors",
        f"{LESION_FILTER} AND scale = 'sqrt'",
        "n, mse, r2",
        [(5, 0.02, 1 - 0.02 / 0.0296)],
    ),
    (
        "huber_loss",
        LESION_FILTER,
        "delta, loss, outlier_share",
        [(0.01, 0.00116, 0.8), (1, 0.01, 0), (10, 0.01, 0)],
    ),
    (
        "colour_limits",
        LESION_FILTER,
        "colour_limit",
        [(0.09 + 0.96 * 0.16,), (0.16 + 0.96 * 0.09,)],
    ),
    (
        "shared_histogram",
        "series = 'Predictions' AND n > 0",
        "bin, n",
        [(0, 1), (15, 2), (63, 1), (98, 1)],
    ),
    ("class_balance", "true", "n, n_high, alpha, imbalance_ratio", [(4, 2, 0.5, 1)]),
    (
        "slide_extent_padding",
        "true",
        "width, n_cells, pad_top, pad_left, pad_right",
        [(5, 2, 511, 509, 510)],
    ),
    (
        "slide_scaler_fit",
        "channel < 2",
        "channel, n_values, scale",
        [(0, 3, math.sqrt(8 / 3)), (1, 2, 1)],
    ),
    (
        "early_stopping",
        "true",
        "epochs_run, stop_epoch, best_epoch, best_val_loss",
        [(33, 32, 2, 0.5)],
    ),
    (
        "plateau_schedule",
        "reduced AND epoch < 21",
        "epoch, learning_rate",
        [(6, 0.02), (12, 0.004), (18, 0.0008)],
    ),
]


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    def build_table(name, columns):
        return pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in zip(*columns.values())],
            tables[name].schema,
        )

    tables = awkward_tables()
    spectra = {
        "run": ["a"] * 3,
        "intensities": [pair + [0] * 158 for pair in ([1, 7], [3, None], [5, 7])],
    }
    overrides = {
        "scored_pixels": SCORED_PIXELS,
        "pixels": PIXELS,
        "epoch_log": EPOCH_LOG,
        "spectra": spectra,
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        tables | {name: build_table(name, overrides[name]) for name in overrides},
    )


@pytest.mark.parametrize(
    ("name", "condition", "columns", "expected"),
    WORKED_EXAMPLES,
    ids=[case[0] for case in WORKED_EXAMPLES],
)
def test_job_matches_hand_computed_result(
    spark, worked, name, condition, columns, expected
):
    rows = (
        jobs()[name](spark, worked)
        .filter(condition)
        .select(*columns.split(", "))
        .collect()
    )
    assert sorted(rows) == [pytest.approx(row) for row in expected]
