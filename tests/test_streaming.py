"""Tests that streaming jobs match the batch results after restarts and a replayed micro-batch."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from pixelspark.plans import load_sql
from pixelspark.sources.tables import Layout
from pixelspark.streaming import pixels, scoring, spectra
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import awkward_tables


@pytest.fixture
def deliver(spark, awkward, tmp_path, out):
    """Run a job after each of two input batches, then rerun it as if it had crashed before committing the second."""

    def run_with_replay(job, *table_names, split_by_slide=False):
        layout = Layout(
            awkward, paths={name: str(tmp_path / name) for name in table_names}
        )
        for batch_id in range(2):
            for name in table_names:
                table = awkward_tables()[name]
                split_keys = (
                    [len(run or "") for run in table["run"].to_pylist()]
                    if split_by_slide
                    else range(len(table))
                )
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    table.filter(np.array(split_keys) % 2 == batch_id),
                    tmp_path / name / f"{batch_id}.parquet",
                )
            job(spark, layout, out)
        for commit_file in ("1", ".1.crc"):
            Path(out, "progress/commits", commit_file).unlink()
        job(spark, layout, out)

    return run_with_replay


def test_each_record_is_scored_exactly_once(spark, awkward, out, deliver):
    deliver(scoring.score_arrivals, "learned_features")
    expected = run_sql(
        awkward, "SELECT pixel_id, batch, lesion, predicted FROM $regressed"
    )
    assert_same_rows(scoring.read_predictions(spark, out), expected)


def test_slide_metrics_deduplicate_redelivered_scores(spark, awkward, out, deliver):
    deliver(scoring.monitor_slides, "scored_pixels")
    expected = run_sql(
        awkward,
        """SELECT batch, count(*) AS n, avg((predicted - density_cd8) ** 2) AS mse,
               count(*) FILTER (density_cd8 > 0.01 AND logit > 0.5) AS tp
           FROM (SELECT DISTINCT * FROM scored_pixels)
           WHERE batch IS NOT NULL AND NOT defects AND isfinite(density_cd8 + predicted + logit) GROUP BY batch""",
    )
    assert_same_rows(
        scoring.read_slide_metrics(spark, out).select(*expected.column_names), expected
    )


def test_new_slides_get_a_scaler_and_components(spark, awkward, out, deliver):
    deliver(spectra.take_in_slides, "spectra", split_by_slide=True)
    expected = run_sql(
        awkward,
        f"""WITH scalers AS ({load_sql("slide_scaler_fit_or_load")})
            SELECT pixel_id, run, origin, components
            FROM $reduced JOIN (SELECT DISTINCT run, origin FROM scalers) USING (run) WHERE $is_included""",
    )
    assert_same_rows(spectra.read_components(spark, out), expected)


def test_pixels_and_features_join_regardless_of_arrival_order(
    spark, awkward, out, deliver
):
    deliver(pixels.pair_arrivals, "pixels", "learned_features")
    select_clause = "SELECT pixel_id, run AS batch, [if(isnan(f), NULL, f) FOR f IN features] AS features"
    assert_same_rows(
        pixels.read_pairs(spark, out).drop("density_cd8"),
        run_sql(
            awkward, f"{select_clause} FROM pixels JOIN $features USING (pixel_id)"
        ),
    )
    unmatched_sql = """SELECT pixel_id, 'pixels' AS side FROM pixels ANTI JOIN learned_features USING (pixel_id)
        UNION ALL SELECT pixel_id, 'learned_features' FROM learned_features ANTI JOIN pixels USING (pixel_id)"""
    assert_same_rows(pixels.read_unmatched(spark, out), run_sql(awkward, unmatched_sql))


def test_raster_keeps_max_pixel_id_per_cell_regardless_of_arrival_order(
    spark, awkward, out, deliver
):
    deliver(pixels.update_raster, "pixels")
    expected = run_sql(
        awkward,
        """SELECT run, y, x, pixel_id, density_cd8, count(*) OVER cell AS n_measurements FROM $placed
           WINDOW cell AS (PARTITION BY run, y, x) QUALIFY pixel_id = max(pixel_id) OVER cell""",
    )
    assert_same_rows(pixels.read_raster(spark, out), expected)
    n_quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert n_quarantined + sum(expected["n_measurements"].to_pylist()) == len(
        awkward_tables()["pixels"]
    )


def test_outputs_are_empty_before_first_micro_batch(spark, awkward, tmp_path, out):
    layout = Layout(
        awkward,
        paths={name: str(tmp_path / name) for name in ("pixels", "learned_features")},
    )
    pixels.pair_arrivals(spark, layout, out)
    scoring.score_arrivals(spark, layout, out)
    assert (
        pixels.read_unmatched(spark, out).collect()
        == scoring.read_predictions(spark, out).collect()
        == []
    )


def test_scoring_uses_sort_merge_join_without_broadcast(deliver, monkeypatch, capsys):
    original_score = scoring.score_delivery

    def score_and_explain(*args):
        (scored_df := original_score(*args)).explain()
        return scored_df

    monkeypatch.setattr(scoring, "score_delivery", score_and_explain)
    deliver(scoring.score_arrivals, "learned_features")
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
