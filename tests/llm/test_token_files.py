import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtally.llm import token_files, tokenizing
from adtally.llm.__main__ import main
from adtally.llm.queries import load_corpus_encoder
from tests import support
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose, table


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return load_corpus_encoder(tokenizer_dir)


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [row.tolist() for row in np.split(ids, offsets[1:-1])]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text() | st.text("as'Σ \u0301\n.1"),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_to_lists(encoder, texts) == list(map(plain_ids, texts))


def test_encoding_is_correct_after_word_cache_reset(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 10)
    for text in (prose(seed, 50) for seed in range(3)):
        assert encode_to_lists(encoder, [text]) == [plain_ids(text)]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(tokenizer_dir):
    tokenizer_path = tokenizer_dir / "byte_bpe_50k.json"
    with pytest.raises(ValueError, match="white space"):
        tokenizing.Encoder(tokenizer_path, 0, by_word=True)
    expected = [
        Tokenizer.from_file(str(tokenizer_path)).encode("a  b\n").ids + [0],
        [0],
    ]
    assert (
        encode_to_lists(tokenizing.Encoder(tokenizer_path, 0), ["a  b\n", None])
        == expected
    )


@pytest.mark.parametrize(
    "encoding, named",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_in_order_with_page_indexes(
    spark, encoder, plain_ids, tmp_path, encoding, named
):
    texts = [*EDGE_CASE_TEXTS, prose(0, 60_000), *(prose(n, 500) for n in range(300))]
    rows = [
        (None, "no id"),
        (-7, "again"),
        (-7, "again"),
        (-7, "other"),
        *enumerate(texts),
    ]
    layout = token_files.FileLayout(encoding, row_group_bytes=20_000, page_bytes=4000)
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write_token_files(
            table(spark, DOCUMENTS_SCHEMA, rows[::-1]), str(tmp_path), encoder, layout
        )

    expected, start = [], 0
    for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in rows):
        expected.append((doc_id, start, len(ids), ids, checksum(ids)))
        start += len(ids)
    tokens_df = token_files.read_token_files(spark, str(tmp_path))
    assert (
        support.tuples(
            tokens_df.withColumn("crc", token_files.ids_checksum("ids")).orderBy(
                "start"
            )
        )
        == expected
    )

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == [row[0] for row in rows]
    columns = [
        file.metadata.row_group(n).column(4)
        for file in files
        for n in range(file.num_row_groups)
    ]
    assert len(columns) > len(files) > 1
    assert all(
        named in column.encodings
        and column.has_offset_index
        and column.has_column_index
        for column in columns
    )


def test_empty_table_exports_no_rows(spark, encoder, tmp_path):
    token_files.write_token_files(
        table(spark, DOCUMENTS_SCHEMA, []), str(tmp_path), encoder
    )
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 0


def test_cli_exported_and_packed_checksums_match_reference(
    spark, small_data, plain_ids, tmp_path
):
    def run_query(query, *columns):
        main([query, "--data", small_data, "--output", str(tmp_path / query)])
        return pq.read_table(tmp_path / query, columns=list(columns))

    rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    documents = [(row["doc_id"], plain_ids(row["text"])) for row in rows]
    doc_checksums = [(n, checksum(ids)) for n, ids in documents]
    piece_checksums = [
        (n, i, checksum(ids[i : i + 4096]))
        for n, ids in documents
        for i in range(0, len(ids), 4096)
    ]
    support.assert_same_rows(
        run_query("token_export", "doc_id", "ids_crc32"), doc_checksums
    )
    support.assert_same_rows(
        run_query("packed_sequences", "doc_id", "start", "ids_crc32"), piece_checksums
    )
