"""Test hard negative mining against brute-force pairwise scoring, and search pruning in the multi-index."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelspark.llm import multi_index
from pixelspark.llm.hard_negatives import MiningConfig, mine_hard_negatives
from pixelspark.llm.multi_index import (
    HIGHEST,
    LOWEST,
    MultiIndexConfig,
    MultiIndex,
    Shard,
    multi_sequence,
)
from pixelspark.operators.folding import deserialise_summaries
from pixelspark.session import create_local_df

SMALL_SHARDS = MultiIndexConfig(codewords=6, sample_rows=100, shard_entries=700)


def brute_force_negatives(rows, is_anchor, config):
    quantised = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    for anchor in filter(is_anchor, quantised):
        query, label = quantised[anchor]
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, (vector, _) in quantised.items()
        }
        ranked = sorted(
            scores.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [vec_id for vec_id in ranked if quantised[vec_id][1] == label][
            : config.positives
        ]:
            low, high = (
                config.low_percent * scores[positive],
                config.high_percent * scores[positive],
            )
            candidates = [
                vec_id
                for vec_id in ranked
                if quantised[vec_id][1] != label and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(candidates[: config.negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def collect_mined_negatives(spark, rows, anchor_step, config):
    vectors = create_local_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).repartition(3)
    vectors = vectors.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in ("vector", "cell", "shard", "score"))
    )
    return sorted(
        mine_hard_negatives(
            vectors, vectors.filter(f"vec_id % {anchor_step} = 0"), config
        ).collect()
    )


def make_clustered_vectors(rng, count, width, noise_std):
    return rng.normal(size=(12, width))[rng.integers(12, size=count)] + rng.normal(
        0, noise_std, (count, width)
    )


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(3, 4, 10, 100, indexing=SMALL_SHARDS)]
)
def test_negatives_match_brute_force_with_ties_and_cell_skew(spark, mining):
    rng = np.random.default_rng(0)
    matrix = np.vstack(
        [
            make_clustered_vectors(rng, 600, 7, 0.2),
            rng.integers(-2, 3, (200, 7)),
            np.ones((400, 7)),
        ]
    )
    rows = list(
        zip(rng.permutation(1200) - 100, matrix.tolist(), rng.integers(4, size=1200))
    )
    expected = sorted(
        brute_force_negatives(rows, lambda vec_id: vec_id % 13 == 0, mining)
    )
    assert (
        len(expected) > 1000
        and collect_mined_negatives(spark, rows, 13, mining) == expected
    )


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid = [
        *(
            (0, [1.0, 0.5, 0.0], 0),
            (1, [1.0], 0),
            (2, [0.0, 0.0, 0.0], 0),
            (3, [-1.0, -1.0, 0.0], 0),
            (4, [], 1),
        ),
        *(
            (5, [0.5, 0.0, 9.0], 1),
            (6, [0.3, 0.1, 0.0], 2),
            (7, [1e6 + 1 / 256, 3e6], 3),
            (8, [2e6 + 1 / 256, 3e6], 3),
        ),
        (9, [1e6 + 1 / 256, 2e6], 4),
    ]
    invalid = [
        (None, [0.6], 1),
        (20, None, 1),
        (21, [0.6], None),
        (22, [0.6, None], 1),
        (23, [0.6, math.nan], 1),
    ]
    invalid += [
        (24, [0.6, 0.0, -math.inf], 1),
        (25, [0.6, 0.0, 1e30], 1),
        (6, [0.3, 0.1, 0.0], 2),
        (6, [0.4], 2),
    ]
    expected = sorted(brute_force_negatives(valid, lambda _: True, MiningConfig()))
    assert {0, 2**53} & {min(row[-1], 2**53) for row in expected} == {0, 2**53}
    assert (
        collect_mined_negatives(spark, valid + invalid, 1, MiningConfig()) == expected
    )
    assert collect_mined_negatives(spark, invalid[:7], 1, MiningConfig()) == []


@settings(deadline=None, database=None)
@given(
    *[
        st.lists(st.integers(-9, 9), min_size=1, max_size=7).map(
            lambda values: sorted(values)[::-1]
        )
    ]
    * 2
)
def test_multi_sequence_yields_each_cell_once_by_descending_sum(first, second):
    steps = list(multi_sequence(first, second))
    assert sorted((i, j) for _, i, j in steps) == list(
        product(range(len(first)), range(len(second)))
    )
    assert [total for total, *_ in steps] == [first[i] + second[j] for _, i, j in steps]
    assert [total for total, *_ in steps] == sorted(
        map(sum, product(first, second)), reverse=True
    )


def test_bounds_hold_out_of_sample_and_prune_most_cells_and_shards(spark, monkeypatch):
    matrix = np.floor(
        256 * make_clustered_vectors(np.random.default_rng(1), 3000, 8, 0.03)
    ).astype(int)
    df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "label": ["a"] * 3000, "vector": list(matrix)})
    )
    index = MultiIndex.build(
        df, MultiIndexConfig(codewords=48, sample_rows=200, shard_entries=2400)
    )
    directory = index.directory
    scores = matrix[:20] @ matrix.T
    cells = np.searchsorted(directory.cells, directory.codebooks.assign(matrix)[0])
    assert (
        directory.cell_bounds(matrix[:20], directory.radii)[:, cells] >= scores
    ).all()
    candidate_shards = directory.reachable(
        pa.array(list(matrix[:20])), pa.array(np.sort(scores)[:, -5])
    )
    assert index.shards.count() == 10 and len(candidate_shards.flatten()) < 20 * 10 / 2

    visited = []

    def multi_sequence_spy(*args):
        return (visited.append(step) or step for step in multi_sequence(*args))

    monkeypatch.setattr(multi_index, "multi_sequence", multi_sequence_spy)
    unsharded = MultiIndex.build(
        df.filter("vec_id < 1000"), MultiIndexConfig(codewords=48)
    )
    (shard_data,) = deserialise_summaries(unsharded.shards.toArrow()["packed"])
    query = {
        "query_id": [-1],
        "label": ["a"],
        "vector": [matrix[0]],
        "lows": [[LOWEST]],
        "highs": [[HIGHEST]],
    }
    (hits,) = (
        Shard(unsharded.directory.codebooks, *shard_data)
        .search(pa.record_batch(query), 5, True)["found"]
        .to_pylist()
    )
    assert [row["score"] for row in hits] == sorted(scores[0, :1000])[:-6:-1] and len(
        visited
    ) < 48**2 / 10
