"""Report tables written by scoring jobs are consistent with the jobs' main output."""

import numpy as np
import pytest

from pixelspark.plans import load_sql
from pixelspark.plans.preparation import spectra_preprocess
from pixelspark.sources.results import Results
from tests.comparing import assert_same_rows, run_sql


def test_preprocessing_reports_missing_values_and_dropped_rows(spark, awkward, out):
    spectra_preprocess(spark, awkward, out)
    expected = run_sql(
        awkward,
        f"""SELECT run, missing_cells, n_rows - count(pixel_id) AS dropped_rows
            FROM ({load_sql("missing_value_census")}) LEFT JOIN ({load_sql("spectra_preprocess")}) USING (run)
            WHERE run IS NOT NULL AND $is_included GROUP BY run, missing_cells, n_rows""",
    )
    assert_same_rows(Results(spark, out).read("losses"), expected)
