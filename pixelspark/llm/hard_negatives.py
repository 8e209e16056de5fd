"""Mine hard negatives for contrastive training: vectors with a different label that score almost as high as a positive.

The top-scoring candidates are often mislabelled positives, while low-scoring ones give no training signal. Each
positive therefore defines a score window below its own score, and its negatives are the top results in that window.
Vectors are quantised to integers first, so scores and ties are deterministic across machines. The searches for
positives and negatives are both exact and share one inverted multi-index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    floor,
    lit,
    sort_array,
    struct,
    transform,
)

from pixelspark.llm.multi_index import HIGHEST, LOWEST, MultiIndexConfig, MultiIndex
from pixelspark.session import run_concurrently, checkpoint_df


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining up to ``positives`` positives per anchor and ``negatives`` negatives per positive.

    Vector components are quantised as ``floor(resolution * x)``. A negative must score between ``low_percent`` and
    ``high_percent`` of its positive's score, inclusive.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    resolution: int = 256
    indexing: MultiIndexConfig = MultiIndexConfig()


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, settings: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``, with ranks starting at 1.

    Both inputs have columns ``(vec_id, embedding, label)``. The score is the inner product with the anchor. Results are
    ranked by descending score, with ties broken by the smaller id. Positives are the top-ranked vectors with the
    anchor's label, excluding the anchor itself. A positive that scores below 0 has an empty window, and a positive with
    no negatives produces no rows.

    Rows are dropped if the id, label or vector is null, if any component is null or non-finite, or if the norm is large
    enough that a score could overflow 64 bits. Vectors with fewer dimensions are treated as zero-padded. Rows are
    deduplicated by id, keeping the smallest label and vector. Extra columns are ignored, and empty input gives an empty
    result.
    """
    index, anchors = run_concurrently(
        vectors.sparkSession,
        lambda: MultiIndex.build(
            _quantise_vectors(vectors, settings.resolution), settings.indexing
        ),
        lambda: _quantise_vectors(anchors, settings.resolution).withColumnRenamed(
            "vec_id", "query_id"
        ),
    )
    unbounded_queries = anchors.withColumns(
        {"lows": array(lit(LOWEST)), "highs": array(lit(HIGHEST))}
    )
    top_matches = index.search(unbounded_queries, settings.positives, same_label=True)
    ranked_positives = sort_array(
        collect_list(struct("rank", "vec_id", "score"))
    ).alias("positives")
    positives = checkpoint_df(top_matches.groupBy("query_id").agg(ranked_positives))

    bound_sql = "transform(positives.score, score -> bigint({}(cast(score AS decimal(19, 0)) * {:d} / 100)))"
    bounds = {
        "lows": bound_sql.format("ceil", settings.low_percent),
        "highs": bound_sql.format("floor", settings.high_percent),
    }
    bounded_queries = anchors.join(positives, "query_id").withColumns(
        {name: expr(sql) for name, sql in bounds.items()}
    )
    negatives = index.search(bounded_queries, settings.negatives, same_label=False)
    return negatives.join(positives, "query_id").selectExpr(
        "query_id AS anchor_id",
        "positives[window].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[window].score AS positive_score",
        "score AS negative_score",
    )


def _quantise_vectors(df: DataFrame, resolution: int) -> DataFrame:
    """Drop invalid rows, quantise the embeddings, deduplicate by id and checkpoint as ``(vec_id, label, vector)``."""
    # A null or NaN component makes the sum null or NaN, so the comparison below also filters out those rows.
    squared_norm = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({resolution:d} * double(x)) + 1, 2))"
    valid_df = (
        df.select("vec_id", "label", "embedding")
        .dropna()
        .filter(expr(squared_norm) < float(HIGHEST))
    )
    vector = transform("embedding", lambda x: floor(resolution * x.cast("double")))
    content = struct(col("label").cast("string").alias("label"), vector.alias("vector"))
    deduplicated_df = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(content).alias("content")
    )
    return checkpoint_df(deduplicated_df.select("vec_id", "content.*"))
