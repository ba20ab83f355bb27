from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from sigwin.runtime import create_small_dataframe
from sigwin.sinks.versioned import VersionedTable
from sigwin.sources.tables import read_path, read_table
from tests.building import make_input_df, unreadable


def make_key_value_df(spark, **values):
    return create_small_dataframe(spark, values.items(), "key string, value int")


def test_upserts_and_deletes_apply_in_order_and_are_compacted(spark, out):
    table = VersionedTable(spark, out, ["key"], max_changes=3)
    table.upsert(make_key_value_df(spark, a=1, b=1, c=1))
    first_version_df = table.read()
    table.upsert(
        make_key_value_df(spark, a=2, d=2), deleted_keys=make_key_value_df(spark, b=0)
    )
    table.upsert(
        make_key_value_df(spark, b=3), deleted_keys=make_key_value_df(spark, d=0)
    )
    assert dict(read_path(spark, out).collect()) == {"a": 2, "b": 3, "c": 1}
    table.upsert(make_key_value_df(spark))
    assert len(table.current_folders()) == 1
    assert dict(table.read().collect()) == {"a": 2, "b": 3, "c": 1}
    assert dict(first_version_df.collect()) == {"a": 1, "b": 1, "c": 1}


def test_small_upserts_do_not_rewrite_large_snapshot(spark, out):
    table = VersionedTable(spark, out, ["key"], max_changes=2)
    snapshot_path = table.replace(
        make_key_value_df(spark, **dict.fromkeys("abcdefghijklmnop", 0))
    )
    table.upsert(
        make_key_value_df(spark, a=1), deleted_keys=make_key_value_df(spark, b=0)
    )
    table.upsert(make_key_value_df(spark, a=2))
    table.upsert(make_key_value_df(spark, c=3))
    assert table.current_folders() == [
        snapshot_path,
        f"{out}/v000000004-digest",
        f"{out}/v000000005-changes",
    ]
    assert sorted(table.read().collect())[:3] == [("a", 2), ("c", 3), ("d", 0)]

    table.upsert(make_key_value_df(spark, b=4))
    with unreadable(Path(out).rglob("*.parquet")):
        table.upsert(
            make_key_value_df(spark, d=5), deleted_keys=make_key_value_df(spark, a=0)
        )
        table.upsert(make_key_value_df(spark, d=6))
    assert [folder.rpartition("-")[2] for folder in table.current_folders()] == [
        "snapshot",
        *["digest"] * 3,
    ]
    assert sorted(table.read().collect())[:4] == [
        ("b", 4),
        ("c", 3),
        ("d", 6),
        ("e", 0),
    ]


def test_failed_write_leaves_table_unchanged(spark, out):
    table = VersionedTable(spark, out, ["key"])
    table.replace(make_key_value_df(spark, a=1))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(8).selectExpr(
                "'a' AS key", "if(id = 7, raise_error('stopped'), 2) AS value"
            )
        )
    assert table.read().collect() == [("a", 1)]
    table.upsert(make_key_value_df(spark, a=3))
    assert table.read().collect() == [("a", 3)]


def test_reading_missing_table_raises(spark, out):
    with pytest.raises(FileNotFoundError):
        read_path(spark, out)
