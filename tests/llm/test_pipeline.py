"""Test that each corpus pipeline stage affects only the injected records it targets."""

import re

import pyarrow as pa
import pytest

import corpus_pipeline
from pixelspark.llm import queries
from pixelspark.llm.corpus import read_table
from tests.llm.made_up import generate_text


def test_injected_records_are_handled_by_expected_stage(spark, corpus, folder, out):
    texts, question = [
        generate_text(seed, 50_000 if seed == 59 else 300) for seed in range(60)
    ], generate_text(500, 40)
    # Inject spam, an uppercased duplicate, a benchmark passage, a fake password and a null text.
    texts += [
        "BUY!! NOW!! " * 100,
        texts[3].upper(),
        f"{generate_text(70, 200)} {question}",
    ]
    texts += [
        f"{generate_text(71, 200)} password=made-up-1234",
        None,
        (5, texts[5]),
        (None, generate_text(72, 99)),
    ]
    sources = [("web", "web", "books", None)[i % 4] for i in range(len(texts))]
    docs = corpus(
        texts, source=sources, n_chars=pa.array([None] * len(texts), pa.int64())
    )
    data_dir = folder(
        documents=docs,
        labels=spark.range(30).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic"),
        benchmark=spark.createDataFrame([(0, question)], "item_id long, text string"),
    )
    mixture = corpus_pipeline.run(spark, data_dir, out).collect()

    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs)
    dropped_ids = [
        set(range(65)) - {row.doc_id for row in stage_df.collect()}
        for stage_df in stage_dfs
    ]
    assert (
        dropped_ids == [{60}, {60, 61}, {60, 61, 62}, {60, 61, 62}]
        and stage_dfs[-1].count() == 62
    )
    redacted = stage_dfs[-1].where("doc_id = 63").first()
    assert (
        redacted.text == f"{generate_text(71, 200)} [SECRET]"
        and redacted.n_chars == len(redacted.text)
    )
    assert sorted(row.position for row in mixture) == list(range(65))
    assert not {row.doc_id for row in mixture} & dropped_ids[-1]


def test_empty_corpus_returns_no_rows(spark, small, folder):
    tables = {
        name: read_table(spark, small, name).limit(0)
        for name in ("documents", "labels", "benchmark")
    }
    assert corpus_pipeline.run(spark, folder(**tables)).collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.personal_data_report, queries.secret_report, queries.source_schedule],
)
def test_query_plan_avoids_python_udfs_and_unscalable_operators(
    spark, small, capsys, query
):
    query(spark, small).explain("formatted")
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition",
        capsys.readouterr().out,
    )
