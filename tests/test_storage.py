"""Tests that table writes are atomic and idempotent."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.sessions import new_session_with_conf
from tests.support.tables import (
    assert_same_rows,
    to_sorted_tuples,
    write_input_tables,
    write_table,
)
from turnout.plans.publishing import InvalidEstateError, load_estate
from turnout.plans.quality import validate_keys
from turnout.sources import files, versions
from turnout.sources.estate import ClubTables
from turnout.sources.schemas import CLUB_TABLE_SCHEMAS
from turnout.sources.scratch import (
    materialize,
    create_scratch_dir,
    scratch_scope,
    replace_materialized,
)
from turnout.sources.tables import AppendOnlyTable, UpsertTable
from turnout.sources.versions import (
    RETENTION_CONFIG_KEY,
    publish_tables,
    get_published_dir,
)

KEY_VALUE_SCHEMA = "key long, value long"


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA).coalesce(1)


def test_load_replaces_previous_load_and_preserves_values(
    spark, small_season, awkward_season, tmp_path
):
    load_estate(spark, small_season, str(tmp_path))
    load_estate(spark, awkward_season, str(tmp_path))
    for name, stored_df in (
        ClubTables.read(spark, get_published_dir(spark, str(tmp_path))).tables().items()
    ):
        assert_same_rows(stored_df, pq.read_table(f"{awkward_season}/{name}.parquet"))


@pytest.fixture
def broken_delivery(tmp_path):
    return write_input_tables(
        tmp_path / "in",
        product_catalogue=[(1, "Match", None, "2025-08-01 00:00:00")],
        fan=[(-1,), (-1,), (-1,), (63,), (64,), (64,), (128,)],
        access_scan=[(None,), (None,), (5,)],
    )


def test_key_violations_are_counted_by_value(spark, broken_delivery):
    assert to_sorted_tuples(
        validate_keys(spark, broken_delivery).filter("violations > 0")
    ) == [
        ("access_scan", "key_not_null", 2),
        ("fan", "key_unique", 2),
        ("product_catalogue", "product_type_not_null", 1),
    ]


def test_load_fails_on_key_violations_before_writing(spark, broken_delivery, tmp_path):
    with pytest.raises(
        InvalidEstateError, match="key_not_null.*key_unique.*product_type_not_null"
    ):
        load_estate(spark, broken_delivery, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_load_fails_on_missing_column(spark, tmp_path):
    input_dir = write_input_tables(tmp_path / "in")
    scans_path = f"{input_dir}/access_scan.parquet"
    pq.write_table(pq.read_table(scans_path).drop_columns("gate"), scans_path)
    with pytest.raises(InvalidEstateError, match="access_scan.gate"):
        load_estate(spark, input_dir, str(tmp_path / "out"))


@pytest.mark.parametrize("column", ["ticket_identifier", "purchaser_fan_id", "price"])
def test_load_fails_when_one_part_file_is_missing_a_column(spark, tmp_path, column):
    input_dir = tmp_path / "in"
    for name in CLUB_TABLE_SCHEMAS:
        for part in range(3):
            write_table(
                input_dir / f"{name}.parquet" / f"{part}.parquet", name, [(part,)]
            )
    middle_file = input_dir / "ticket_line.parquet" / "1.parquet"
    pq.write_table(pq.read_table(middle_file).drop_columns(column), middle_file)
    with pytest.raises(
        InvalidEstateError, match=f"Missing columns: ticket_line.{column}$"
    ):
        load_estate(spark, str(input_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_failed_write_keeps_previous_version_published(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_published_dir(spark, root)
    first_version_dir = publish_tables(
        spark, root, {"a": spark.range(1), "b": spark.range(1)}
    )
    failing_df = spark.range(2).filter(F.assert_true(F.col("id") < 1).isNull())
    with pytest.raises(PySparkException):
        publish_tables(spark, root, {"a": spark.range(2), "b": failing_df})
    assert get_published_dir(spark, root) == first_version_dir


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for num_rows in (1, 2):
        publish_tables(spark, str(tmp_path), {"a": spark.range(num_rows)})
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendOnlyTable(spark, f"{tmp_path}/home, away/", KEY_VALUE_SCHEMA)
    assert to_sorted_tuples(table.read()) == []
    for version in (1, 1, 2):
        stored_df = table.append(make_key_value_df(spark, (version, 0)), version)
        assert to_sorted_tuples(stored_df) == [(version, 0)]
    assert to_sorted_tuples(table.read()) == [(1, 0), (2, 0)]


def test_version_count_and_listing_size_stay_bounded_over_many_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "_GROUP_SIZE", 4)
    table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fan_in=3)
    for batch_id in range(20):
        assert to_sorted_tuples(
            table.append(make_key_value_df(spark, (batch_id, 0)), batch_id)
        ) == [(batch_id, 0)]
        assert len(table.versions.current()) <= 6

    listings = []
    original_child_names = files.child_names

    def spy_child_names(*args):
        listings.append(original_child_names(*args))
        return listings[-1]

    monkeypatch.setattr(files, "child_names", spy_child_names)
    assert to_sorted_tuples(table.read()) == [(batch_id, 0) for batch_id in range(20)]
    assert len(listings) == 3 and max(map(len, listings)) <= 4


def test_retention_deletes_only_superseded_versions_written_while_enabled(
    spark, tmp_path
):
    def publish(session):
        return Path(publish_tables(session, str(tmp_path), {"a": session.range(1)}))

    retention_session = new_session_with_conf(spark, {RETENTION_CONFIG_KEY: "1"})
    version_dirs = [
        publish(session)
        for session in (spark, retention_session, retention_session, retention_session)
    ]
    assert [version_dir.exists() for version_dir in version_dirs] == [
        True,
        False,
        True,
        True,
    ]


def test_retention_keeps_dependencies_of_current_version(spark, tmp_path):
    retention_session = new_session_with_conf(spark, {RETENTION_CONFIG_KEY: "0"})
    table = AppendOnlyTable(
        retention_session, str(tmp_path), KEY_VALUE_SCHEMA, fan_in=2
    )
    for batch_id in range(6):
        table.append(make_key_value_df(retention_session, (batch_id, 0)))
    assert table.read().count() == 6
    assert len(list(tmp_path.glob("0*"))) == len(table.versions.current())


@pytest.mark.parametrize("compact_after, versions_read", [(64, 4), (2, 1)])
def test_upsert_keeps_last_write_per_key(spark, tmp_path, compact_after, versions_read):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after)
    table.seed(make_key_value_df(spark, (None, 0), (1, 0), (2, 0), (3, 0)))
    table.upsert(
        make_key_value_df(spark, (None, 1), (4, 1)),
        removed=make_key_value_df(spark, (1, 0), (2, 0)),
    )
    table.seed(make_key_value_df(spark, (9, 9)))
    table.upsert(make_key_value_df(spark, (2, 2), (4, 2)))
    table.upsert(
        make_key_value_df(spark, (None, 3)), removed=make_key_value_df(spark, (4, 2))
    )
    assert to_sorted_tuples(table.read()) == [(None, 3), (2, 2), (3, 0)]
    assert len(table.versions.current()) == versions_read


def test_small_deltas_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2
    )
    table.seed(make_key_value_df(spark, *[(key, 0) for key in range(100)]))
    for value in range(1, 5):
        table.upsert(
            make_key_value_df(spark, (0, value)),
            removed=make_key_value_df(spark, (value, 0)),
        )
    assert to_sorted_tuples(table.read()) == [
        (0, 4),
        *[(key, 0) for key in range(5, 100)],
    ]
    assert [version.number for version in table.versions.current()] == [0, 3, 4]


def test_upsert_newer_ignores_stale_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.seed(make_key_value_df(spark, (1, None), (2, None)))
    table.upsert_newer(make_key_value_df(spark, (1, 5), (1, 3), (3, 1)), ["value"])
    table.upsert_newer(make_key_value_df(spark, (1, 4), (3, 2)), ["value"])
    assert to_sorted_tuples(table.read()) == [(1, 5), (2, None), (3, 2)]


def test_materialize_writes_to_checkpoint_dir(spark):
    (data_file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(data_file).path.startswith(urlparse(checkpoint_dir).path)


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert not Path(urlparse(scoped_file).path).exists()
    assert outer_df.count() == 3


def test_replace_materialized_deletes_previous_files(spark):
    previous_df = materialize(spark.range(3).coalesce(1))
    (previous_file,) = previous_df.inputFiles()
    assert replace_materialized(previous_df, previous_df.filter("id > 0")).count() == 2
    assert not Path(urlparse(previous_file).path).exists()


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session, "rows")
