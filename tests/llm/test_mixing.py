"""Test source mixing against a sequential earliest-deadline-first (EDF) simulation, and its fairness guarantee."""

import heapq
import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, count, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelspark.llm import deadlines
from pixelspark.llm.deadlines import earliest_deadline_first
from pixelspark.llm.mixing import (
    MixtureConfig,
    mix_sources,
    schedule_sources,
    to_integer_shares,
)
from pixelspark.llm.queries import source_schedule

SOURCES = ["web"] * 300 + ["code"] * 40 + [None] * 7 + ["unlisted"] * 3
WEIGHTS = {None: Fraction(1, 10), "code": Fraction(2, 10), "web": Fraction(7, 10)}


@pytest.fixture
def docs(corpus):
    return corpus([None] * len(SOURCES), source=SOURCES)


def simulate_schedule(shares):
    """Yield ``(lane, block, release, deadline, slot)`` for each slot of the EDF schedule, in order."""
    total, ready = sum(shares), []
    pending = [(0, lane, 0) for lane, share in enumerate(shares) if share]
    for slot in count():
        while pending and pending[0][0] <= slot:
            release, lane, block = heapq.heappop(pending)
            heapq.heappush(
                ready, (-(-(block + 1) * total // shares[lane]), lane, block, release)
            )
        deadline, lane, block, release = heapq.heappop(ready)
        yield lane, block, release, deadline, slot
        heapq.heappush(pending, ((block + 1) * total // shares[lane], lane, block + 1))


@pytest.mark.parametrize("range_bits", [3, deadlines.RANGE_BITS])
def test_edf_matches_single_queue_across_range_boundaries(
    spark, monkeypatch, range_bits
):
    monkeypatch.setattr(deadlines, "RANGE_BITS", range_bits)
    rng = random.Random(7)
    releases = [
        rng.choice([0, 140, 290, rng.randrange(300), rng.randrange(300)])
        for _ in range(256)
    ]
    blocks = [
        (release + rng.choice([1, 2, 9, 200]), block_id, release)
        for block_id, release in enumerate(releases)
    ]
    pending, expected = set(blocks), []
    for slot in range(300):
        if next_block := min(
            (block for block in pending if block[2] <= slot), default=None
        ):
            pending.remove(next_block)
            expected.append((*next_block, slot))
    assert pending and len(expected) < 300
    df = spark.createDataFrame(blocks, "deadline long, number long, release long")
    assert sorted(
        earliest_deadline_first(df, 300, ties=["number"]).collect()
    ) == sorted(expected)


def test_handles_many_small_sources_and_one_hot_key(spark, monkeypatch):
    monkeypatch.setattr(deadlines, "RANGE_BITS", 13)
    sizes = [12_000, *(1 + site % 3 for site in range(12_000))]
    sources = [f"{lane:05}" for lane, size in enumerate(sizes) for _ in range(size)]
    docs = spark.createDataFrame(
        pa.table({"doc_id": range(len(sources)), "source": sources})
    )
    cols = (
        mix_sources(docs, MixtureConfig(exponent=1, block_size=1))
        .toArrow()
        .sort_by("slot")
        .to_pydict()
    )
    schedule = zip(
        map(int, cols["source"]),
        cols["block"],
        cols["release"],
        cols["deadline"],
        cols["slot"],
    )
    assert list(schedule) == list(islice(simulate_schedule(sizes), len(sources)))
    assert sorted(cols["doc_id"]) == list(range(len(sources)))


def test_positions_of_duplicate_ids_are_independent_of_input_order(spark):
    rows = [
        (1, "web", "a", None),
        (1, "web", "b", None),
        (1, "web", None, {"k": 1}),
        (1, "web", None, {"k": 2}),
    ]
    schema = "doc_id long, source string, `the.text` string, digest map<string, int>"
    dfs = (
        spark.createDataFrame(input_rows, schema).coalesce(1)
        for input_rows in (rows, rows[::-1])
    )
    forward, reverse = (
        mix_sources(docs, MixtureConfig(block_size=1)).orderBy("position").collect()
        for docs in dfs
    )
    assert (
        forward == reverse
        and len(forward) == 4
        and all(row in [result[:4] for result in forward] for row in rows)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=8).filter(any))
def test_every_prefix_deviates_from_target_by_less_than_one_block(shares):
    period = sum(shares)
    schedule = list(islice(simulate_schedule(shares), period))
    for source_idx, share in enumerate(shares):
        slots = [slot for lane, *_, slot in schedule if lane == source_idx]
        assert len(slots) == share
        assert all(
            abs(period * sum(slot < end for slot in slots) - share * end) < period
            for end in range(period + 1)
        )


def test_block_slots_match_sequential_schedule(docs):
    config = MixtureConfig(
        {"web": 0.7, "code": 0.2, None: 0.1, "absent": 5}, block_size=3, budget=333
    )
    rows = schedule_sources(docs, config).collect()
    mixed = sorted(
        (row for row in rows if row.slot is not None), key=lambda row: row.position
    )
    assert [row.position for row in mixed] == list(range(333)) and {
        row.doc_id for row in rows
    } == set(range(350))

    counts = Counter()
    for slot in range(111):
        windows = {
            name: (math.floor(counts[name] / w), math.ceil((counts[name] + 1) / w))
            for name, w in WEIGHTS.items()
        }
        name = min(
            (name for name in WEIGHTS if windows[name][0] <= slot),
            key=lambda name: windows[name][1],
        )
        for row in mixed[3 * slot : 3 * slot + 3]:
            assert (row.source, row.block, row.release, row.deadline) == (
                name,
                counts[name],
                *windows[name],
            )
            assert (
                row.release <= row.slot == slot < row.deadline
                and row.target_weight == float(WEIGHTS[name])
            )
        counts[name] += 1

    for name, size in Counter(SOURCES).items():
        group = [row for row in mixed if row.source == name]
        assert all(
            (row.doc_id, row.epoch) == (group[i % size].doc_id, i // size)
            for i, row in enumerate(group)
        )
        assert len({row.doc_id for row in group}) == min(size, len(group))
    assert Counter(mix_sources(docs.repartition(7), config).collect()) == Counter(mixed)


def test_long_mixture_tracks_exact_weights_without_starving_low_weight_source(docs):
    weights = {"web": math.pi, "code": math.sqrt(2), None: 7e-5}
    n_slots = 200_000
    mixed = mix_sources(
        docs.select("doc_id", "source"),
        MixtureConfig(weights, block_size=1, budget=n_slots),
    )
    cols = mixed.toArrow().sort_by("slot").to_pydict()
    assert cols["slot"] == list(range(n_slots))
    targets = {name: weight / sum(weights.values()) for name, weight in weights.items()}
    assert dict(zip(cols["source"], cols["target_weight"])) == pytest.approx(
        targets, rel=1e-12
    )
    for name, target in targets.items():
        cumulative_counts = accumulate(source == name for source in cols["source"])
        assert (
            max(
                abs(n_blocks - target * end)
                for end, n_blocks in enumerate(cumulative_counts, 1)
            )
            < 1
        )


def test_default_weights_downsample_dominant_source(spark, docs, folder):
    counts = Counter(
        row.source
        for row in source_schedule(spark, folder(documents=docs))
        .dropna(subset="slot")
        .collect()
    )
    weights = {name: math.sqrt(size) for name, size in Counter(SOURCES).items()}
    assert counts == pytest.approx(
        {name: 350 * w / sum(weights.values()) for name, w in weights.items()}, abs=5
    )


def test_weights_can_apply_to_token_counts(corpus):
    docs = corpus(
        [""] * 400,
        source=["long"] * 200 + ["short"] * 200,
        tokens=[10] * 200 + [1, None, 0, -4] * 50,
    )
    mixed = mix_sources(
        docs,
        MixtureConfig(
            {"long": 1, "short": 1}, size="tokens", block_size=20, budget=400
        ),
    )
    assert Counter(row.source for row in mixed.collect()) == {"long": 20, "short": 200}


def test_handles_duplicate_rows_and_empty_input(corpus):
    docs = corpus(
        [(1, "a"), (1, "a"), (None, "b"), (2, "x" * 200_000)],
        source=pa.array([None] * 4, pa.string()),
    )
    mixed = mix_sources(docs, MixtureConfig(block_size=1)).collect()
    assert sorted(row.doc_id for row in mixed) == [1, 1, 2] and sorted(
        row.position for row in mixed
    ) == [0, 1, 2]
    assert {row.lane for row in mixed} == {"lane"} and mix_sources(
        docs.limit(0)
    ).collect() == []


def test_to_integer_shares_is_exact_and_rejects_invalid_weights():
    assert to_integer_shares([1 / 3, 2 / 3, 0]) == [1, 2, 0]
    assert all(
        Fraction(*to_integer_shares([weight, 1])) == weight
        for weight in (math.pi, 1e-30)
    )
    for weights in ([0, 0], [1, -1], [1, math.nan]):
        with pytest.raises(ValueError, match="weights must"):
            to_integer_shares(weights)
