"""The command line, from delivered files to tables that SQL can read."""

import pytest

from adtally.cli import main
from adtally.sources.incremental import IncrementalStore
from adtally.sources.store import TableStore
from tests.support import (
    make_csv_text,
    make_staging_row,
    tuples,
    update,
    write_data_folder,
    make_zip_archive,
)


def test_list_prints_each_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("channel_performance ") for line in lines) and all(
        line.endswith(".") for line in lines
    )


def test_query_prints_and_saves_result(spark, small_data, tmp_path, capsys):
    main(
        [
            "query",
            "profile_head",
            "--data",
            small_data,
            "--save",
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    assert "campaign_id" in capsys.readouterr().out
    assert TableStore(spark, str(tmp_path)).table("profile_head").count() == 5
    main(["folders", "--store", str(tmp_path)])
    assert capsys.readouterr().out.startswith("current\tprofile_head\t")


def test_refresh_upsert_and_append_update_same_warehouse(spark, tmp_path):
    source = tmp_path / "source"
    store_args = ["--store", str(tmp_path / "store"), "--database", "marketing"]
    source.mkdir()
    (source / "first.csv").write_text(make_csv_text(make_staging_row("1")))
    main(["refresh", "--source", str(source), *store_args])
    data_dir = write_data_folder(
        tmp_path, {"campaign_updates": [update(1, 0, 1, company="Bolt")]}
    )
    main(["upsert", "--data", data_dir, *store_args])
    (source / "second.csv").write_text(make_csv_text(make_staging_row("2")))
    main(["append", "--source", str(source), *store_args])
    view = spark.sql("SELECT campaign_id, company_name FROM marketing.vw_top_campaigns")
    assert tuples(view) == [(1, "Bolt"), (2, "Acme")]


def test_analysis_and_streaming_commands_write_tables(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    (source / "1.csv").write_text(make_csv_text(make_staging_row("1")))
    (source / "1.zip").write_bytes(
        make_zip_archive({"a.csv": make_csv_text(make_staging_row("1"))})
    )
    data_dir = write_data_folder(tmp_path, {"campaign_updates": [update(1, 0, 1)]})
    for args, table_name in [
        (["report", "--source", str(source)], "channel_performance"),
        (["explore", "--source", str(source)], "channel_summary"),
        (["watch", "--source", str(source)], "campaigns"),
        (["follow", "feed-monitor", "--data", data_dir], "daily_counts"),
    ]:
        store_dir = str(tmp_path / args[0])
        main([*args, "--store", store_dir])
        assert IncrementalStore(spark, store_dir).table(table_name).count() == 1


@pytest.mark.parametrize("command", ["report", "append", "watch"])
def test_malformed_lines_and_skipped_files_are_recorded(spark, tmp_path, command):
    source = tmp_path / "source"
    store_dir = str(tmp_path / "store")
    source.mkdir()
    (source / "1.csv").write_text(make_csv_text(make_staging_row("1")))
    if command == "append":
        main(["refresh", "--source", str(source), "--store", store_dir])
    (source / "2.CSV").write_text(
        make_csv_text(make_staging_row("2")) + "\ntoo,short\n"
    )
    (source / "3.tsv").write_text("Campaign_ID\n3\n")
    main([command, "--source", str(source), "--store", store_dir])
    read_table = IncrementalStore(spark, store_dir).table
    assert tuples(
        read_table("campaigns").select("campaign_id").orderBy("campaign_id")
    ) == [(1,), (2,)]
    assert tuples(read_table("malformed_lines")) == [(2, "too,short")]
    assert [
        row.path.rsplit("/", 1)[1] for row in read_table("skipped_files").collect()
    ] == ["3.tsv"]
