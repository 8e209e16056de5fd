"""Small synthetic test tables covering the edge cases that can occur in real data."""

from functools import cache
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

CHANNELS, FEATURES = 160, 32
LONG_NAME = "restained_" * 30
QUOTED_NAME = 'K7 "thin", côté+B/2 '

# (row count, height, width) per slide. "hot" holds over a third of all rows; "wide" exceeds the canvas width.
SLIDES = {
    "hot": (330, 21, 19),
    "wide": (60, 3, 1031),
    "tall": (70, 141, 4),
    QUOTED_NAME: (60, 9, 8),
    "0071": (50, 8, 8),
    "": (40, 6, 7),
    "left out": (50, 7, 7),
    "Left Out": (40, 5, 9),
    "damaged": (10, 3, 3),
    "single": (1, 1, 1),
    None: (20, 5, 5),
}


def write_tables(output_dir, tables):
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def inject_edge_cases(rng, values, edge_cases, fraction=0.04):
    """Return ``values`` as a list with roughly ``fraction`` of them replaced by random edge cases."""
    return [
        edge_cases[rng.integers(len(edge_cases))] if rng.random() < fraction else value
        for value in np.asarray(values).tolist()
    ]


@cache
def awkward_tables():
    rng = np.random.default_rng(5)
    run_schema = pa.schema({"run": pa.string()})
    folders = [
        "hot",
        "wide",
        "tall",
        QUOTED_NAME,
        "0071",
        "",
        "left out",
        "damaged",
        "single",
        "no pixels",
    ]
    scaler_runs = ["hot", QUOTED_NAME, "left out", "Left Out", "damaged", "no pixels"]
    masses = [f"{600 + 7.5 * channel:.2f}" for channel in range(CHANNELS)]
    masses[3:6] = " 622.50 ", "6.3e+02", "637.5.1"
    return {
        **_generate_measurements(rng),
        "scored_pixels": _generate_scored_pixels(rng),
        "epoch_log": _generate_epoch_log(rng),
        "peak_masses": pa.table({"channel": range(CHANNELS), "mass_text": masses}),
        "contaminants": pa.table(
            {
                "mz": [
                    622.625,
                    622.375,
                    630.19,
                    630.19,
                    637.5,
                    645.21,
                    1792.5,
                    5.0,
                    None,
                    nan,
                    inf,
                ]
            }
        ),
        "slide_folders": pa.table([folders], run_schema),
        "excluded_slides": pa.table(
            [["left out", "left out", None, "HOT", "unknown"]], run_schema
        ),
        "saved_scalers": pa.table(
            {
                "run": scaler_runs,
                "scales": rng.uniform(2, 9, (len(scaler_runs), CHANNELS)).tolist(),
            }
        ),
        "model_weights": _generate_model_weights(rng),
        "tree_nodes": _generate_tree_nodes(rng),
    }


def _generate_measurements(rng):
    runs = [name for name, (n_rows, _, _) in SLIDES.items() for _ in range(n_rows)]
    n = len(runs)
    y, x = (
        np.array([rng.integers(SLIDES[run][axis]) for run in runs], float)
        for axis in (1, 2)
    )
    y[:60], x[:60] = 2, 2
    wide_start = runs.index("wide")
    x[wide_start : wide_start + 14] = (
        0,
        3,
        4,
        126,
        127,
        128,
        129,
        190,
        191,
        192,
        193,
        1027,
        1028,
        1030,
    )
    ids = np.concatenate(
        [[-(2**62), 2**62 + 1, 2**62 + 2], rng.permutation(5 * n)[: n - 3]]
    )

    signal = rng.standard_normal((n, 6))
    density = np.round(np.clip(0.1 + 0.08 * signal[:, 0], 0, 1) ** 2, 3)
    pixels = {
        "pixel_id": ids,
        "run": runs,
        "x": inject_edge_cases(
            rng, x + rng.choice([0, 0.75], n), [None, nan, -1.0, -0.5, inf]
        ),
        "y": inject_edge_cases(rng, y, [None, nan, -1.0, -0.0]),
        "density_cd8": inject_edge_cases(
            rng, density, [None, nan, 0.01, 0.03, -0.5, -1.0, 1.5, inf, 1e-18], 0.1
        ),
        "density_defects": inject_edge_cases(
            rng, rng.choice([0, 0, 0, 0.05, 0.1, 0.6], n), [None, nan]
        ),
        "density_lesion": inject_edge_cases(
            rng, rng.choice([0, 0.5, 0.8, 1], n), [None, nan]
        ),
        "density_microdissection_1": [
            0.5 if run in ("hot", "tall") else None for run in runs
        ],
        "density_microdissection_2": [
            0.25 if run in ("hot", "0071") else None for run in runs
        ],
        "defects": [
            run == "damaged" or flag
            for run, flag in zip(
                runs, inject_edge_cases(rng, rng.random(n) < 0.1, [None])
            )
        ],
        "lesion": inject_edge_cases(rng, rng.random(n) < 0.6, [None]),
    }

    intensities = np.exp(
        1
        + 0.3 * signal @ rng.standard_normal((6, CHANNELS))
        + 0.4 * rng.laplace(size=(n, CHANNELS))
    )
    intensities *= rng.random((n, CHANNELS)) > 0.25
    intensities[:, 7], intensities[:, 8], intensities[:, 10] = (
        0,
        0.1,
        2 * intensities[:, 9],
    )
    intensities[100:120] = intensities[100]
    spectra = [
        inject_edge_cases(rng, row, [None, nan, inf, -0.01, -500.0], 0.0005)
        for row in intensities
    ]
    spectra[20:25] = (
        None,
        [nan] * CHANNELS,
        [0.0] * CHANNELS,
        [*spectra[23][:3], nan, *spectra[23][4:]],
        None,
    )

    features = signal @ rng.standard_normal(
        (6, FEATURES)
    ) / 3 + 0.5 * rng.standard_normal((n, FEATURES))
    features[100:220] = features[100]
    feature_columns = {
        f"f{index}": inject_edge_cases(rng, column, [None, nan, -inf], 0.001)
        for index, column in enumerate(features.T)
    }

    def build_table_with_unmatched_ids(columns, unmatched_indices):
        pixel_ids = np.where(
            np.isin(np.arange(n), unmatched_indices), 10 * n + np.arange(n), ids
        )
        return pa.table({"pixel_id": pixel_ids, **columns}).take(rng.permutation(n))

    return {
        "pixels": pa.table(pixels).take(rng.permutation(n)),
        "spectra": build_table_with_unmatched_ids(
            {
                "run": inject_edge_cases(rng, runs, [None, "hot", LONG_NAME], 0.02),
                "intensities": spectra,
            },
            [70, 400],
        ),
        "learned_features": build_table_with_unmatched_ids(
            feature_columns, [70, 71, 500]
        ),
    }


def _generate_scored_pixels(rng, n=1500):
    batch_names = [
        "hot",
        "hot",
        "hot",
        QUOTED_NAME,
        "0412",
        "",
        "line\r\nbreak \\N",
        "flat",
        "empty",
        None,
    ]
    batch = np.array(
        [batch_names[index] for index in rng.integers(len(batch_names), size=n)]
    )
    batch[:5] = "pair", "pair", "three", "three", "three"
    density = np.round(np.maximum(rng.normal(0.02, 0.03, n), 0), 3) * (batch != "empty")
    predicted = np.where(
        batch == "flat", 0.1, np.round(density + rng.normal(0.01, 0.02, n), 4)
    )
    logit = np.where(
        rng.random(n) < 0.35, 0.5, np.round(60 * density + rng.normal(-1, 1, n), 2)
    )
    table = pa.table(
        {
            "pixel_id": 5 * 10**9 + rng.permutation(n),
            "batch": batch,
            "x": pa.array(
                inject_edge_cases(rng, 3 * rng.integers(-2, 12, n), [None]), pa.int32()
            ),
            "y": pa.array(
                inject_edge_cases(rng, rng.integers(14, size=n), [None, 2**31 - 1]),
                pa.int32(),
            ),
            "density_cd8": inject_edge_cases(rng, density, [None, nan, -0.0, inf]),
            "defects": inject_edge_cases(rng, rng.random(n) < 0.08, [None]),
            "lesion": inject_edge_cases(
                rng, (rng.random(n) < 0.5) & (batch != "0412"), [None]
            ),
            "predicted": inject_edge_cases(rng, predicted, [None, nan, -inf]),
            "logit": inject_edge_cases(
                rng, logit, [None, nan, 800.0, -800.0, inf, 0.0, -0.0, 0.1 + 0.2]
            ),
        }
    )
    return table.take(rng.permutation([*range(n), *range(40, 70), *[50] * 150]))


def _generate_epoch_log(rng):
    trial_losses = [
        1 / np.arange(1, 60) + rng.normal(0, 0.004, 59),
        [0.5] * 90,
        np.arange(45.0),
        [3, 2, 1, *[nan] * 50],
        1 - 6e-9 * np.arange(80),
        [None, None],
        [0.7],
        [inf, inf, 1, -inf, -inf, 2],
        inject_edge_cases(rng, rng.random(170), [None, nan]),
    ]
    edge_case_batches = [
        None,
        [],
        [None],
        [
            {"n_rows": None, "loss": 1.0},
            {"n_rows": 0, "loss": 1.0},
            {"n_rows": 4, "loss": nan},
        ],
    ]
    rows = []
    for trial_id, losses in enumerate(trial_losses):
        for epoch, loss in enumerate(losses):
            batches = [
                {"n_rows": size, "loss": rng.random()} for size in (2**31 - 1, 2048, 77)
            ]
            batches = edge_case_batches[epoch // 5 % 4] if epoch % 5 == 1 else batches
            rows += [
                {
                    "trial_id": trial_id,
                    "epoch": epoch + epoch // 7,
                    "batches": batches,
                    "val_loss": loss,
                }
            ] * (1 + epoch % 2)
    batch_type = pa.struct({"n_rows": pa.int32(), "loss": pa.float64()})
    schema = pa.schema(
        {
            "trial_id": pa.int64(),
            "epoch": pa.int32(),
            "batches": pa.list_(batch_type),
            "val_loss": pa.float64(),
        }
    )
    return pa.Table.from_pylist(rows, schema).take(rng.permutation(len(rows)))


def _generate_model_weights(rng):
    mlp_shapes = [(12, FEATURES), (8, 12), (4, 8), (1, 4)]
    layer_shapes = {
        "linear": [(1, FEATURES)],
        "regressor": mlp_shapes,
        "classifier": mlp_shapes,
        "reduction": [(32, CHANNELS), (32, 32)],
        "tree_scaler": [(1, CHANNELS)],
        "unet": [
            (16, 288),
            (16, 144),
            (32, 144),
            (32, 288),
            (16, 128),
            (16, 288),
            (16, 144),
            (1, 16),
        ],
    }
    rows = [
        (
            model,
            layer,
            unit,
            rng.normal(0.05, 0.1),
            rng.normal(0, n_inputs**-0.5, n_inputs) + 3 * (model == "tree_scaler"),
        )
        for model, shapes in layer_shapes.items()
        for layer, (n_units, n_inputs) in enumerate(shapes)
        for unit in range(n_units)
    ]
    fields = {
        "model": pa.string(),
        "layer": pa.int32(),
        "unit": pa.int32(),
        "bias": pa.float64(),
    }
    table = pa.table(
        list(zip(*rows)), pa.schema(fields | {"weights": pa.list_(pa.float64())})
    )
    return table.take(rng.permutation(len(rows)))


def _generate_tree_nodes(rng):
    rows = []
    for tree in range(16):
        n_splits = 0 if tree == 1 else 7
        for node in range(n_splits):
            left, right = 2 * node + 1, 2 * node + 2
            split = (
                rng.integers(12),
                rng.choice([0, 0.5, 1.5]),
                left,
                right,
                rng.choice([left, right]),
            )
            rows.append((tree, node, *split, None))
        rows += [
            (tree, node, *[None] * 5, rng.normal(0.03, 0.01))
            for node in range(n_splits, 2 * n_splits + 1)
        ]
    child_fields = dict.fromkeys(
        ["below_node", "other_node", "missing_node"], pa.int32()
    )
    fields = {
        "tree": pa.int32(),
        "node": pa.int32(),
        "channel": pa.int64(),
        "threshold": pa.float64(),
        **child_fields,
    }
    return pa.table(list(zip(*rows)), pa.schema(fields | {"leaf": pa.float64()})).take(
        rng.permutation(len(rows))
    )
