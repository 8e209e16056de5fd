"""The feature count is inferred from the file: training uses all features, and scoring fails on a count mismatch."""

import numpy as np
import pyarrow as pa
import pytest

from pixelspark.plans import feature_sets
from pixelspark.plans.feature_sets import compare_feature_files, score_feature_file
from pixelspark.plans.linear import linear_score
from pixelspark.sources.tables import Layout, Tables
from tests import brute_force


@pytest.fixture
def narrow(changed):
    return changed(learned_features=lambda table: table.drop_columns("f31"))


@pytest.fixture
def wide(changed):
    return changed(
        learned_features=lambda table: table.add_column(
            0, "f32", pa.array(np.sin(range(len(table))))
        )
    )


@pytest.mark.parametrize("job", [linear_score])
def test_saved_models_reject_feature_count_mismatch(spark, narrow, wide, job):
    for data_dir, n_features in ((narrow, 31), (wide, 33)):
        with pytest.raises(
            ValueError, match=f"expects 32 inputs, the vectors have {n_features}"
        ):
            job(spark, data_dir)


def test_features_are_sorted_numerically_and_explicit_count_is_validated(spark, wide):
    assert Tables(spark, wide).feature_names == [f"f{i}" for i in range(33)]
    with pytest.raises(ValueError, match="holds 33 features, not 32"):
        Tables(spark, Layout(wide, features=32)).features()


def test_feature_file_comparison_uses_all_features(spark, awkward, narrow, wide, out):
    data_dirs = {"narrow": narrow, "wide": wide}
    paths = {
        name: f"{data_dir}/learned_features.parquet"
        for name, data_dir in data_dirs.items()
    }
    results = compare_feature_files(spark, awkward, paths, out).collect()
    assert [row[:2] for row in results] == [("narrow", 31), ("wide", 33)]
    for name, _, *actual in results:
        valid_filter = (
            "$is_included AND isfinite(density_cd8) AND density_cd8 BETWEEN 0 AND 1"
        )
        train, val = (
            brute_force.load_feature_rows(
                data_dirs[name],
                f"{valid_filter} AND run {op} (SELECT run FROM saved_scalers)",
            )
            for op in ("IN", "NOT IN")
        )
        weights, bias = brute_force.least_squares(
            train["features"], np.sqrt(train["density_cd8"])
        )
        train_pair, val_pair = (
            (np.sqrt(rows["density_cd8"]), rows["features"] @ weights + bias)
            for rows in (train, val)
        )
        metrics = (
            brute_force.r_squared(*train_pair),
            np.mean(np.subtract(*val_pair) ** 2),
            brute_force.r_squared(*val_pair),
        )
        assert actual == pytest.approx([len(train_pair[0]), len(val_pair[0]), *metrics])
        predictions = dict(
            score_feature_file(spark, data_dirs[name], f"{out}/models/{name}").collect()
        )
        assert [predictions[pixel_id] for pixel_id in val["pixel_id"]] == pytest.approx(
            val_pair[1]
        )
    with pytest.raises(ValueError, match="expects 31 inputs"):
        score_feature_file(spark, wide, f"{out}/models/narrow")


def test_feature_file_comparison_does_not_shuffle(spark, awkward, monkeypatch, capsys):
    moments_of = feature_sets.moments_of
    monkeypatch.setattr(
        feature_sets,
        "moments_of",
        lambda vectors: vectors.rows.explain() or moments_of(vectors),
    )
    compare_feature_files(
        spark, awkward, {"learned": f"{awkward}/learned_features.parquet"}
    )
    plans = capsys.readouterr().out
    assert plans.count("FileScan") == 2 and "Exchange" not in plans
