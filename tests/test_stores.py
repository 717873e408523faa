"""Table stores publish changes atomically and never delete files."""

import random
from types import SimpleNamespace

import pytest

from adtally.sources import incremental, scratch
from adtally.sources.incremental import DELETED, IncrementalStore, semi_join_filter
from adtally.sources.store import TableStore
from adtally.sources.warehouse import Warehouse
from tests.support import assert_same_rows, tuples


def test_write_is_not_visible_until_published(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish(
        store.write_all({"a": spark.range(1), "b": spark.range(2)}), stage="first"
    )
    unpublished = store.write_all({"a": lambda: spark.range(3)})
    assert TableStore(spark, str(tmp_path)).table("a").count() == 1

    store.publish(unpublished)
    reopened = TableStore(spark, str(tmp_path))
    assert (
        reopened.table("a").count(),
        reopened.table("b").count(),
        reopened.notes,
    ) == (3, 2, {"stage": "first"})


def test_replace_keeps_superseded_and_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    store = TableStore(spark, str(tmp_path))
    old_df = store.replace("a", spark.range(1))
    old_folder = store.path(store.tables["a"].folder)
    assert store.replace("a", spark.range(2)).count() == 2
    assert old_df.count() == 1 and (tmp_path / "notes.txt").exists()
    assert store.superseded_folders() == [old_folder]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="no published table 'a'"):
        TableStore(spark, str(tmp_path)).table("a")


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.replace("a", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace("a", spark.range(2))


def test_views_reflect_latest_release_and_are_registered_in_new_catalog(
    spark, tmp_path
):
    location = str(tmp_path / "it's a warehouse")
    warehouse = Warehouse(spark, location)
    warehouse.publish(
        warehouse.write_all({"a": spark.range(3)}),
        {"size": "SELECT count(*) AS n FROM {a}"},
    )
    assert tuples(warehouse.table("size")) == [(3,)]
    warehouse.replace("a", spark.range(5))
    assert tuples(warehouse.table("size")) == [(5,)]

    Warehouse(spark, location, "attached_again")
    assert tuples(spark.sql("SELECT n FROM attached_again.size")) == [(5,)]


def test_recreated_table_is_empty_and_inserts_match_columns_by_name(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    df = spark.createDataFrame([(1, "x")], "id bigint, name string")
    warehouse.replace("a", df)
    warehouse.publish({"a": warehouse.recreate("a", df.schema)})
    assert warehouse.table("a").isEmpty()
    warehouse.insert(warehouse.tables["a"], df.select("name", "id"))
    warehouse.insert(warehouse.tables["a"], spark.range(1))
    assert_same_rows(warehouse.table("a"), [(1, "x"), (0, None)])


@pytest.mark.parametrize("initial_rows", [5, 20_000])
def test_merges_match_reference_dict_across_minor_and_major_compaction(
    spark, tmp_path, monkeypatch, initial_rows
):
    monkeypatch.setattr(incremental, "MAX_LAYERS", 2)
    rng, store, expected = random.Random(5), IncrementalStore(spark, str(tmp_path)), {}
    batches = [[(key, key, False) for key in range(initial_rows)]]
    batches += [
        [(key, step, rng.random() < 0.4) for key in rng.sample([None, *range(8)], 5)]
        for step in range(6)
    ]
    for batch in batches:
        changes_df = spark.createDataFrame(
            batch, f"key int, value int, {DELETED} boolean"
        )
        store.publish({"a": store.merge("a", changes_df, ["key"])})
        expected |= {key: value for key, value, _ in batch}
        for key in [key for key, _, deleted in batch if deleted]:
            del expected[key]
        assert sorted(tuples(store.table("a")), key=str) == sorted(
            expected.items(), key=str
        )
        assert len(store.tables["a"].layers) <= 2
    assert store.tables["a"].folder.startswith("a/r1_") == (
        initial_rows > 5
    ), "only a small base is rewritten"

    keys_df = spark.createDataFrame([(None,), (2,), (3,), (-1,)], "key int")
    actual_df = store.read(store.tables["a"], semi_join_filter(keys_df, ["key"]))
    assert_same_rows(
        actual_df, [item for item in expected.items() if item[0] in (None, 2, 3)]
    )


def test_append_keeps_duplicate_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_LAYERS", 2)
    store = IncrementalStore(spark, str(tmp_path))
    for _ in range(5):
        store.publish({"a": store.append("a", spark.range(2))})
    assert_same_rows(
        IncrementalStore(spark, str(tmp_path)).table("a"), [(0,), (1,)] * 5
    )


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_scratch_root(mock_spark)


def test_scratch_path_uses_configured_checkpoint_dir():
    calls = []
    mock_sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=calls.append
    )
    mock_spark = SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR_SETTING: "hdfs:///shared"}, sparkContext=mock_sc
    )
    assert scratch.new_scratch_path(mock_spark, "work").startswith(
        "hdfs:///shared/"
    ) and calls == ["hdfs:///shared"]


def test_store_opens_at_latest_release(spark, tmp_path):
    for release in range(10):
        store = TableStore(spark, str(tmp_path))
        assert store.release == release
        store.publish({})


def test_small_layers_are_compacted_without_rewriting_large_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_LAYERS", 2)
    store = IncrementalStore(spark, str(tmp_path))
    for num_rows in (100_000, 10_000, 1, 1, 1):
        store.publish({"a": store.append("a", spark.range(num_rows))})
    assert (
        store.tables["a"].layers[0].startswith("a/r2_")
        and store.table("a").count() == 110_003
    )
    with pytest.raises(ValueError, match="layers"):
        TableStore(spark, str(tmp_path)).table("a")


def test_sql_clients_see_appends_merges_and_schema_evolution(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("a", spark.range(2))
    warehouse.publish({"a": warehouse.append("a", spark.range(2, 4))})
    for changes in (
        [(1, "old", False), (2, None, True)],
        [(1, "new", False), (None, "no id", False)],
    ):
        changes_df = spark.createDataFrame(
            changes, f"id int, note string, {DELETED} boolean"
        )
        warehouse.publish({"a": warehouse.merge("a", changes_df, ["id"])})
    for actual_df in (warehouse.table("a"), warehouse.read(warehouse.tables["a"])):
        assert_same_rows(actual_df, [(0, None), (1, "new"), (3, None), (None, "no id")])
