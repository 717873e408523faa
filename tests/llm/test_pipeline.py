from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from adtally.llm.frames import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose, table, words


def write_labels(spark, data_dir, trusted_ids):
    table(
        spark, "doc_id long, quality int", [(n, 1) for n in trusted_ids]
    ).write.parquet(f"{data_dir}/labels.parquet")


def test_each_stage_transforms_rows_and_preserves_schema(spark, plain_ids, tmp_path):
    clean = [(n, prose(n, 120), "en", ("books", "web", None)[n % 3]) for n in range(90)]
    clean += [
        (90, prose(90, 5000), "en", "web"),
        (None, prose(91, 50), None, None),
        clean[1],
    ]
    duplicates = [
        (100, clean[0][1], "en", "web"),
        (101, clean[2][1] + " kalo", "en", "web"),
    ]
    # Synthetic, deliberately corrupted text.
    low_quality = [
        (200, "KA### LO$$$ " * 40, "en", "web"),
        (201, None, "en", "web"),
        (202, "", None, None),
    ]
    write_labels(spark, tmp_path, range(0, 90, 3))

    docs, stage_counts = (
        table(spark, DOCUMENTS_SCHEMA, clean + duplicates + low_quality),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, str(tmp_path)), name)
        assert result.dtypes == docs.dtypes
        docs = result
        stage_counts.append(Counter(row[:4] for row in docs.collect()))
    assert stage_counts[0] == Counter(clean + duplicates) and stage_counts[
        1
    ] == Counter(clean)

    assert all(n <= 2 * stage_counts[1][row] for row, n in stage_counts[2].items())
    assert all(stage_counts[2][row] == 2 for row in clean if row[3] == "books")
    word_totals = [
        sum(len(words(row[1])) for row in row_counts.elements())
        for row_counts in stage_counts
    ]
    assert abs(word_totals[2] - 1.5 * word_totals[1]) <= (5000 + 120) / 2

    packed_tokens = Counter()
    expected_tokens = Counter()
    for piece in corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect():
        packed_tokens[piece.doc_id] += piece.length
    for doc_id, text, _, _ in stage_counts[2].elements():
        expected_tokens[doc_id] += len(plain_ids(text))
    assert packed_tokens == expected_tokens


def test_sample_corpus_is_densely_packed_and_deduplicated(spark, small_data):
    pieces = corpus_pipeline.run(spark, small_data).collect()
    assert sum(row.length for row in pieces) >= 0.97 * 4096 * len(
        {row.sequence_id for row in pieces}
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    }
    assert len({texts[row.doc_id] for row in pieces}) == len(
        {row.doc_id for row in pieces}
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
