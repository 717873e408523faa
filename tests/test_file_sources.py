"""Tests for reading CSV files and zip archives. The malformed lines and corrupt archives are synthetic."""

import csv
import gzip
import random
import re
import zipfile
from collections import Counter
from functools import partial

import pytest

from adtally.plans import loads, reports
from adtally.queries import loading, streams, warehouse
from adtally.scaling.concurrency import run_concurrently
from adtally.sources import csv_files, inference, zip_archives
from adtally.sources.landing import fingerprint_folder, land_files
from adtally.sources.store import TableStore
from tests import plain_python
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    csv_line,
    make_csv_text,
    make_dataframe,
    settings,
    make_staging_row,
    tuples,
    write_data_folder,
    make_zip_archive,
)


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "delivered files"
    folder.mkdir()
    return folder


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_land_files_writes_exact_bytes_named_by_file_id(spark, source):
    bodies = {1: "\ufeffa,b\r\n1,é", -2: "", 3: "x\n"}
    rows = [
        {"file_id": file_id, "file_name": "../same.csv", "body": body}
        for file_id, body in bodies.items()
    ]
    files_df = make_dataframe(spark, "csv_files", rows)
    empty_fingerprint = fingerprint_folder(spark, str(source))
    for _ in range(2):
        land_files(files_df, "body", str(source), "csv")
    landed = {path.name: path.read_bytes() for path in source.iterdir()}
    assert landed == {
        f"{file_id}.csv": body.encode() for file_id, body in bodies.items()
    }
    assert (
        fingerprint_folder(spark, str(source))
        == fingerprint_folder(spark, str(source))
        != empty_fingerprint
    )


def test_every_line_after_header_is_loaded_or_quarantined(source, store):
    edge_case_row = make_staging_row(
        "2",
        company=' Say "Hi", Ltd. ',
        location="back\\",
        language="lone\rreturn",
        duration="NA",
        roi=None,
    )
    malformed_lines = [
        "   ",
        "1,2,3",
        csv_line(make_staging_row("3")) + ",",
        '4,"never closed' + "," * 14,
    ]
    lines = [
        csv_line(make_staging_row("skipped")),
        csv_line(edge_case_row),
        "",
        *malformed_lines,
        csv_line(make_staging_row("5")),
        CSV_HEADER,
        ",".join(['""'] * 16),
    ]
    (source / "1.csv").write_bytes("\r\n".join(lines).encode())
    (source / "2.csv").write_text("\n" + csv_line(make_staging_row("6")) + "\n")
    (source / "3.csv").write_text("")
    (source / "notes.txt").write_text("not\na delivery")

    expected = [
        (1, *edge_case_row.values()),
        (1, *make_staging_row("5").values()),
        (1, *CSV_HEADER.split(",")),
        (1, *[None] * 16),
        (2, *make_staging_row("6").values()),
    ]
    for _ in range(2):
        assert_same_rows(loads.load_staging(str(source), store), expected)
        assert_same_rows(
            store.table(loads.MALFORMED_LINES), [(1, line) for line in malformed_lines]
        )


def test_staging_load_handles_csv_parser_edge_cases(source, store):
    rows = [
        make_staging_row("\ufeff1", campaign_date='"\0'),
        make_staging_row("2", company="," * 50_000),
    ]
    (source / "1.csv").write_text(make_csv_text(*rows) + "," * 50_000)
    assert_same_rows(
        loads.load_staging(str(source), store), [(1, *row.values()) for row in rows]
    )
    assert tuples(store.table(loads.MALFORMED_LINES)) == [(1, "," * 50_000)]


def test_staging_load_round_trips_random_fields(source, store):
    rng = random.Random(4)
    alphabet = 'a ",\\\t\r#\0é\ufeff\u2028'
    records = [
        ["".join(rng.choices(alphabet[:size], k=rng.randrange(4))) for _ in range(16)]
        for size in [8, 12] * 1000
    ]
    (source / "1.csv").write_bytes(
        "\n".join([CSV_HEADER, *map(csv_line, records)]).encode()
    )
    expected = [(1, *[field or None for field in record]) for record in records]
    assert_same_rows(loads.load_staging(str(source), store), expected)


def test_large_file_is_split_into_partitions_without_data_loss(spark, source):
    (source / "big.csv").write_text(
        make_csv_text(*[make_staging_row(str(i)) for i in range(3000)])
    )
    (source / "packed.csv.gz").write_bytes(
        gzip.compress(make_csv_text(make_staging_row("3000")).encode())
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, {**small_split_conf, "spark.sql.files.openCostInBytes": "0"}):
        records_df = csv_files.read_records(spark, str(source))
        assert records_df.rdd.getNumPartitions() > 10
        assert sorted(int(row.campaign_id) for row in records_df.collect()) == list(
            range(3001)
        )


def test_types_are_inferred_per_file_and_widened_across_files(
    spark, source, either_join
):
    (source / "1.csv").write_text(
        'id,"a.b",cost,note\n1, 2 ,$5,NA\n2,N/A,6,\nshort,line\n'
    )
    (source / "2.csv").write_text("a.b,id\n9223372036854775808,-3\n")
    lines_df = csv_files.read_lines(spark, str(source))
    assert_same_rows(
        inference.infer_column_types(lines_df),
        [
            (1, 1, "id", "bigint", 2, 0),
            (1, 2, "a.b", "bigint", 1, 1),
            (1, 3, "cost", "string", 2, 0),
            (1, 4, "note", "string", 0, 2),
            (2, 1, "a.b", "double", 1, 0),
            (2, 2, "id", "bigint", 1, 0),
        ],
    )
    inferred_df = inference.read_inferred(lines_df).table
    assert (
        inferred_df.schema.simpleString()
        == "struct<file_id:bigint,a.b:double,id:bigint,cost:string,note:string>"
    )
    assert_same_rows(
        inferred_df,
        [
            (1, 2.0, 1, "$5", None),
            (1, None, 2, "6", None),
            (2, 2.0**63, -3, None, None),
        ],
    )


def test_inferred_table_contains_every_record(spark, small_data):
    inferred_df = loading.scan_csv_inferred(spark, small_data)
    converters = [
        {"bigint": int, "double": float, "string": str}[dtype]
        for _, dtype in inferred_df.dtypes[1:]
    ]
    expected = [
        (
            file["file_id"],
            *[
                value and convert(value)
                for convert, value in zip(converters, record.values(), strict=True)
            ],
        )
        for file in plain_python.read_table_rows(small_data, "csv_files")
        for record in plain_python.records_by_header(file["body"])
        if list(record) != list(record.values())
    ]
    assert_same_rows(inferred_df, expected)


def write_archives(source):
    member_text = '\ufeff"DATE",extra,roi,Campaign_Id\r\n2023-01-05,x,"NA",7\r\n\r\nshort,line\r\n"a ""b"", c",,1.5,'
    (source / "1.zip").write_bytes(
        make_zip_archive(
            {
                "deep/folder/a.csv": member_text,
                "notes.txt": member_text,
                "empty.csv": "",
            }
        )
    )
    archive_bytes = make_zip_archive(
        {"good.csv": member_text, "bad.csv": "roi\nINTACT"}, zipfile.ZIP_STORED
    )
    (source / "2.zip").write_bytes(archive_bytes.replace(b"INTACT", b"BROKEN"))
    (source / "3.zip").write_bytes(archive_bytes[:-25])
    (source / "4.zip").write_bytes(make_zip_archive({}))
    (source / "5.zip").write_bytes(b"")
    return [
        (1, "deep/folder/a.csv", "7", None, None, "2023-01-05"),
        (1, "deep/folder/a.csv", None, None, "1.5", 'a "b", c'),
    ]


def test_archive_load_maps_columns_by_header_and_reports_corrupt_input(source, store):
    expected = write_archives(source)
    loaded_df = loads.load_archives(str(source), store)
    assert_same_rows(
        loaded_df.select(
            "file_id", "member_name", "campaign_id", "company", "roi", "campaign_date"
        ),
        expected,
    )
    assert tuples(store.table(loads.MALFORMED_LINES)) == [
        (1, "deep/folder/a.csv", "short,line")
    ]
    assert sorted(
        row.file_id for row in store.table(loads.DAMAGED_ARCHIVES).collect()
    ) == [2, 3, 5]


def test_archive_member_allows_many_extra_columns(spark, source):
    extra_columns = [f"extra {i}" for i in range(30)]
    lines = [
        csv_line([*extra_columns, "Company", "ROI"]),
        csv_line([*extra_columns, 'a "b", c', "n/a"]),
        csv_line(extra_columns),
    ]
    (source / "1.zip").write_bytes(make_zip_archive({"wide.csv": "\n".join(lines)}))
    assert tuples(
        zip_archives.read_records(spark, str(source)).select("company", "roi")
    ) == [('a "b", c', None)]


def test_large_archives_are_streamed_from_storage_in_blocks(spark, source):
    write_archives(source)
    large_csv = make_csv_text(
        *[make_staging_row(str(i), company="é" * 20) for i in range(20_000)]
    )
    (source / "6.zip").write_bytes(make_zip_archive({"big.csv": large_csv}))
    streamed_df = zip_archives.read_blocks(spark, str(source), in_memory_bytes=0)
    assert_same_rows(streamed_df, zip_archives.read_blocks(spark, str(source)))
    large_archive_df = streamed_df.filter("file_id = 6")
    assert large_archive_df.count() > 1
    assert (
        zip_archives.parse_by_header(large_archive_df)
        .filter("is_record AND company = repeat('é', 20)")
        .count()
        == 20_000
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_archive_load_matches_python_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        loading.zip_archive_load(spark, data_dir),
        plain_python.read_archive_rows(data_dir),
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_cleaned_export_matches_python_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = [
        (
            *row.values(),
            100 * row["clicks"] / row["impressions"] if row["impressions"] else None,
        )
        for row in plain_python.read_complete_archive_rows(data_dir)
    ]
    assert expected
    assert_same_rows(loading.cleaned_csv_export(spark, data_dir), expected)


def test_export_overwrites_previous_output_and_preserves_special_characters(
    spark, source, store
):
    labels = ["  ", ' "a", b ', "back\\", '\\"', "lone\rreturn", "#1", "\t"]
    (source / "1.zip").write_bytes(
        make_zip_archive({"a.csv": make_csv_text(make_staging_row("1"))})
    )
    loads.export_cleaned(str(source), store)
    (source / "1.zip").write_bytes(
        make_zip_archive(
            {
                "a.csv": make_csv_text(
                    *[make_staging_row("1", company=label) for label in labels]
                )
            }
        )
    )
    assert sorted(
        row.company for row in loads.export_cleaned(str(source), store).collect()
    ) == sorted(labels)
    header = (
        spark.read.text(store.path(store.tables[loads.CLEANED_EXPORT].folder))
        .first()
        .value
    )
    assert header.startswith("campaign_id,company,") and header.endswith(
        ",campaign_date,ctr"
    )


def test_unicode_noncharacter_does_not_truncate_lines_in_any_load(spark, tmp_path):
    text = make_csv_text(
        *[
            make_staging_row(str(i), company="a\uffffb" if i == 2 else "Acme")
            for i in range(1, 7)
        ]
    )
    file_row = {
        "file_id": 1,
        "body": text,
        "content": make_zip_archive({"a.csv": text}),
    }
    tables = {"csv_files": [file_row], "zip_files": [file_row]}
    load_jobs = [
        loading.csv_staging_load,
        loading.zip_archive_load,
        loading.cleaned_csv_export,
        streams.stream_csv_ingest,
    ]
    data_dir = write_data_folder(tmp_path, tables)
    summary_jobs = [loading.exploration_run, warehouse.warehouse_refresh]
    results = run_concurrently(
        spark,
        {
            job.__name__: partial(job, spark, data_dir)
            for job in load_jobs + summary_jobs
        },
    )
    for job in load_jobs:
        assert sorted(row.company for row in results[job.__name__].collect()) == [
            "Acme"
        ] * 5 + ["a\uffffb"]
    assert {row[1] for row in results["exploration_run"].collect()} == {6}
    assert dict(tuples(results["warehouse_refresh"]))["campaigns"] == 6


def test_fields_parse_consistently_in_short_long_and_wide_lines(spark, source):
    cases = {
        '"a""b"': 'a"b',
        'a"b': 'a"b',
        "a\uffffb": "a\uffffb",
        '"a"b"': None,
        '"open': None,
    }
    expected = [(str(i), value) for i, value in enumerate(cases.values()) if value]
    for name, last_field, num_extra in [
        ("1", "", 0),
        ("2", "x" * 21_000, 0),
        ("3", "", 9),
    ]:
        lines = [
            f"{i},{field}{',' * (14 + num_extra)}{last_field}"
            for i, field in enumerate(cases)
        ]
        text = "\n".join(
            [
                CSV_HEADER + ",extra" * num_extra,
                *lines,
                "9" + "," * (15 + num_extra) + '"open',
            ]
        )
        (source / f"{name}.csv").write_text(text)
        (source / f"{name}.zip").write_bytes(make_zip_archive({"a.csv": text}))
    assert_same_rows(
        csv_files.read_records(spark, str(source)).select("campaign_id", "company"),
        expected * 2,
    )
    assert_same_rows(
        zip_archives.read_records(spark, str(source)).select("campaign_id", "company"),
        expected * 3,
    )


def test_extensions_are_case_insensitive_and_skipped_files_are_reported(source, store):
    (source / "2.CSV").write_text(make_csv_text(make_staging_row("2")))
    (source / "packed.Csv.GZ").write_bytes(
        gzip.compress(make_csv_text(make_staging_row("4")).encode())
    )
    (source / "3.Zip").write_bytes(
        make_zip_archive({"a.csv": make_csv_text(make_staging_row("3"))})
    )

    def list_skipped_files():
        return sorted(
            row.path.rpartition("/")[2]
            for row in store.table(loads.SKIPPED_FILES).collect()
        )

    assert_same_rows(
        loads.load_staging(str(source), store).select("campaign_id"), [("2",), ("4",)]
    )
    assert list_skipped_files() == ["3.Zip"]
    assert tuples(
        loads.load_archives(str(source), store).select("file_id", "campaign_id")
    ) == [(3, "3")]
    assert list_skipped_files() == ["2.CSV", "packed.Csv.GZ"]


def test_inferred_load_export_and_exploration_report_skipped_files(
    spark, source, store
):
    (source / "1.csv").write_text(make_csv_text(make_staging_row("1")))
    (source / "2.zip").write_bytes(
        make_zip_archive({"a.csv": make_csv_text(make_staging_row("2"))})
    )

    def list_skipped_files():
        skipped_df = TableStore(spark, store.location).table(loads.SKIPPED_FILES)
        return sorted(row.path.rpartition("/")[2] for row in skipped_df.collect())

    loads.load_inferred(str(source), store)
    assert list_skipped_files() == ["2.zip"]
    loads.export_cleaned(str(source), store)
    assert list_skipped_files() == ["1.csv"]
    (source / "notes.txt").write_text("not a delivery")
    reports.run_exploration(spark, str(source), store.location)
    assert list_skipped_files() == ["1.csv", "notes.txt"]


@pytest.mark.parametrize("in_memory_bytes", [0, zip_archives.IN_MEMORY_BYTES])
def test_corrupt_member_is_detected_in_streamed_and_in_memory_reads(
    spark, source, in_memory_bytes
):
    compression_methods = [zipfile.ZIP_BZIP2, zipfile.ZIP_DEFLATED, zipfile.ZIP_LZMA]
    for method in compression_methods:
        content = bytearray(
            make_zip_archive({"a.csv": make_csv_text(make_staging_row("1"))}, method)
        )
        content[50:70] = b"\xff" * 20
        (source / f"{method}.zip").write_bytes(content)
    (source / "1.zip").write_bytes(b"PK")
    blocks_df = zip_archives.read_blocks(spark, str(source), in_memory_bytes)
    assert_same_rows(
        blocks_df.select("file_id", "member_name"),
        [(file_id, None) for file_id in [1, *compression_methods]],
    )


def test_storage_error_is_not_treated_as_corruption():
    class UnreachableFile:
        def size(self):
            return 1000

        def read_at(self, size, position):
            raise OSError("connection reset")

    with pytest.raises(zip_archives.StorageError):
        zipfile.ZipFile(zip_archives.StoredFile(UnreachableFile()))


def test_duplicate_and_mixed_case_column_names_preserve_all_values(
    spark, source, store
):
    (source / "1.csv").write_text(
        '\n  \na,a, ROI ,File_ID,\n1,2,3,4,5\n"a","a"," ROI ",File_ID,""\n1,2\n'
    )
    (source / "2.csv").write_text("roi,A_2\n0.5,x\n")
    (source / "3.csv").write_text('a,"broken\n1,2\n')
    inferred_df = loads.load_inferred(str(source), store)
    assert [row.asDict() for row in inferred_df.orderBy("file_id").collect()] == [
        {
            "file_id": 1,
            "a": 1,
            "a_3": 2,
            "roi": 3.0,
            "file_id_2": 4,
            "unnamed": 5,
            "a_2": None,
        },
        {
            "file_id": 2,
            "a": None,
            "a_3": None,
            "roi": 0.5,
            "file_id_2": None,
            "unnamed": None,
            "a_2": "x",
        },
    ]
    reasons_df = store.table(loads.MALFORMED_LINES).select("file_id", "reason")
    assert_same_rows(
        reasons_df, [(1, "repeated_header"), (1, "malformed"), (3, "no_header")]
    )


def test_files_with_incompatible_schemas_are_quarantined_without_failing_the_read(
    spark,
):
    bodies = ["id,roi\n1,2", "ROI,id\n3,4", "id,other\n5,x"]
    bodies += [
        ",".join(f"{file_index}.{column_index}" for column_index in range(16)) + "\n1"
        for file_index in range(300)
    ]
    files = [{"file_id": file_id, "body": body} for file_id, body in enumerate(bodies)]
    lines_df = csv_files.split_file_bodies(make_dataframe(spark, "csv_files", files))
    inferred_df, quarantined_df = inference.read_inferred(lines_df, max_columns=2)
    assert_same_rows(inferred_df.select("file_id", "id", "roi"), [(0, 1, 2), (1, 4, 3)])
    assert_same_rows(
        quarantined_df.groupBy("reason").count(),
        [("no_header", 300), ("other_columns", 1)],
    )
    assert tuples(inference.read_inferred(lines_df, columns=["Other", "ID"]).table) == [
        (2, "x", 5)
    ]


def test_mixed_csv_load_matches_python_reference(spark, small_data):
    loaded_df = loading.mixed_csv_load(spark, small_data)
    converters = {
        name: {"bigint": int, "double": float, "string": str}[dtype]
        for name, dtype in loaded_df.dtypes
    }

    def parse_fields(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return []

    expected = []
    for file in plain_python.read_table_rows(small_data, "mixed_csv_files"):
        lines = [
            line
            for line in re.split("\r?\n", file["body"].removeprefix("\ufeff"))
            if line.strip(" ")
        ]
        (header, *records), name_counts, column_names = (
            map(parse_fields, lines or [""]),
            Counter(["file_id"]),
            [],
        )
        for name in (raw_name.strip(" ").lower() or "unnamed" for raw_name in header):
            name_counts[name] += 1
            column_names.append(
                name if name_counts[name] == 1 else f"{name}_{name_counts[name]}"
            )
        for record in (
            record
            for record in records
            if len(record) == len(header) and record != header
        ):
            non_null_fields = [
                (name, text)
                for name, text in zip(column_names, record)
                if text not in plain_python.NULL_TOKENS
            ]
            values = {name: converters[name](text) for name, text in non_null_fields}
            expected.append((file["file_id"], *map(values.get, loaded_df.columns[1:])))
    assert expected
    assert_same_rows(loaded_df, expected)
