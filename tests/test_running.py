"""Tests for job setup: the CLI, table layouts and the shared checkpoint directory."""

import json
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow import feather

from pixelspark import cli
from pixelspark.plans import load_sql
from pixelspark.plans.audits import tissue_mask_summary
from pixelspark.session import get_shared_folder
from pixelspark.sources.tables import Layout
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import awkward_tables


def test_cli_runs_job_and_writes_result(spark, awkward, out, tmp_path):
    (tmp_path / "config.json").write_text(json.dumps({"deltas": [0.5, 2]}))
    cli.main(
        [
            "huber_loss",
            "--data",
            awkward,
            "--out",
            out,
            "--config",
            str(tmp_path / "config.json"),
        ]
    )
    assert {row.delta for row in spark.read.parquet(f"{out}/result").collect()} == {
        0.5,
        2,
    }


def test_reads_feather_table_with_column_mapping(spark, awkward, tmp_path):
    pixels = awkward_tables()["pixels"].rename_columns(
        {"run": "batch", "density_cd8": "Density_CD4"}
    )
    feather.write_feather(
        pixels.append_column("unused", pa.repeat(1, len(pixels))),
        tmp_path / "pixels.feather",
    )
    layout = Layout(
        "elsewhere",
        paths={"pixels": str(tmp_path / "pixels.feather")},
        stored_as={"pixels.run": "batch", "pixels.density_cd8": "density_cd4"},
    )
    assert_same_rows(
        tissue_mask_summary(spark, layout),
        run_sql(awkward, load_sql("tissue_mask_summary")),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert (
        [get_shared_folder(configured_spark)] == checkpoint_dirs == ["hdfs:///shared"]
    )
