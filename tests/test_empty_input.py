"""Jobs succeed on input with no pixels, returning either their fixed set of rows or an empty result."""

import pytest

from pixelspark.cli import jobs
from tests.made_up import awkward_tables, write_tables

NON_EMPTY_TABLES = ("peak_masses", "model_weights", "tree_nodes")


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    tables = {
        name: table if name in NON_EMPTY_TABLES else table.slice(0, 0)
        for name, table in awkward_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.mark.parametrize(
    "name", ["ica_unmix", "linear_least_squares", "raster_conv_block"]
)
def test_model_jobs_return_no_rows(spark, empty, name):
    assert jobs()[name](spark, empty).collect() == []
