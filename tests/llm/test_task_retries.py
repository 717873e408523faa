"""Retrying tasks that fail partway through, as on executor loss, must not change the results."""

import pytest

from adtally.llm import packing, partial_matching
from adtally.llm.queries import load_corpus_encoder, read_corpus_table
from tests.support import assert_same_rows, make_flaky_dataframe


def packed(documents):
    return packing.pack(
        packing.split_into_pieces(documents, load_corpus_encoder(), 1024),
        1024,
        shard_pieces=100,
    )


def scored(documents):
    return partial_matching.score_documents(
        documents, partial_matching.train_models(documents, context_bytes=1)
    )


@pytest.mark.parametrize("job", [packed, scored])
def test_task_retries_do_not_change_results(spark, small_data, job):
    documents = read_corpus_table(spark, small_data, "documents")
    assert_same_rows(job(make_flaky_dataframe(documents)), job(documents))
