"""Many distinct texts with the same doc_id, or a null one, must not be skewed into a single task."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtally.llm.frames import materialize, exclude_ids
from adtally.llm.mixing import apply_mix
from adtally.llm.sharded import Model, score_blocks
from tests.llm.corpus import DOCUMENTS_SCHEMA, table
from tests.support import settings

NUM_ROWS = 600_000


@pytest.fixture(scope="module")
def half_without_ids(spark):
    columns = [
        "if(id % 2 = 0, NULL, id) AS doc_id",
        "'web' AS source",
        "concat('text ', id) AS text",
    ]
    return materialize(spark.range(NUM_ROWS).selectExpr(*columns), "documents")


def test_null_ids_do_not_skew_block_sizes(spark, half_without_ids):
    class BlockSizeScorer:
        schema = "block_size long"

        def keys(self, block: pa.Table) -> np.ndarray:
            return np.array([0])

        def score(
            self, block: pa.Table, keys: np.ndarray, weights: np.ndarray
        ) -> dict[str, np.ndarray]:
            return {"block_size": np.full(len(block), len(block))}

    model = Model(
        spark.range(1).selectExpr("id AS key", "1 AS weight"), BlockSizeScorer()
    )
    n_rows, max_size = (
        score_blocks(half_without_ids, "text", [model], 8)
        .agg(F.count("*"), F.max("block_size"))
        .first()
    )
    assert n_rows == NUM_ROWS and max_size < NUM_ROWS / 7


def test_null_ids_do_not_skew_mix_partitions(spark, half_without_ids):
    plan = (
        half_without_ids.select("doc_id", "source")
        .distinct()
        .withColumn("copies", F.lit(2))
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        partition_counts = (
            apply_mix(half_without_ids, plan)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    sizes = [row["count"] for row in partition_counts]
    assert sum(sizes) == 2 * NUM_ROWS and max(sizes) < sum(sizes) / 3


def test_exclude_ids_drops_all_matching_rows(spark, either_join):
    rows = [(1, "a"), (1, "b"), (2, None), (None, "c"), (None, "d"), (3, "e"), (3, "e")]
    documents = table(spark, DOCUMENTS_SCHEMA, [(*row, "en", "web") for row in rows])
    documents = documents.withColumns(
        {name: F.lit("extra") for name in ("digest", "_salt", "_right_doc_id")}
    )
    filtered_df = exclude_ids(
        documents, table(spark, "doc_id long", [(1,), (1,), (None,), (9,)])
    )
    assert filtered_df.dtypes == documents.dtypes
    assert sorted(row[:2] for row in filtered_df.collect()) == [
        (2, None),
        (3, "e"),
        (3, "e"),
    ]
