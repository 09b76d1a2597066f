"""Tests for feed files, catalog tables, scratch directories and the external JDBC database.

All file contents, both valid and malformed, are synthetic.
"""

from collections import Counter
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error

from policymart.concurrency import map_concurrently
from policymart.operators.sizing import TASK_SIZE_SETTING
from policymart.plans.history.screening import rejected_rows
from policymart.schemas import FEEDS, FLAG_FEED, INPUT_SCHEMAS
from policymart.sources.database import Database, TableLayout
from policymart.sources.feed_files import list_feed_files, read_feed
from policymart.sources.jdbc import JdbcDatabase
from policymart.sources.replay import (
    split_by_arrival_time,
    write_feed_files,
    write_line_files,
)
from policymart.sources.scratch import (
    Scratch,
    materialize,
    scratch_scope,
    shared_folder,
)
from policymart.sources.tables import literal_table, read_deliveries
from tests.plans import settings
from tests.rows import (
    count_row_occurrences,
    create_feed_df,
    list_data_files,
    write_feed_file,
)

MONTHLY_LAYOUT = TableLayout(["month"])


def months(spark, *rows):
    return literal_table(spark, rows, "note string, month string")


def with_failing_column(df):
    return df.repartition(2).withColumn(
        "note", raise_error("made-up failure").cast("string")
    )


def make_stub_session(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_read_feed_preserves_raw_field_values(spark, tmp_path):
    content = '\r\nAÑO€;;"q; x ;NULL;007;a;b\r\n\r\nshort\r\n1;2;3;4;5;6;7;8;9'
    (tmp_path / "tb_productos_financieros.CSV").write_bytes(content.encode("cp1252"))
    assert count_row_occurrences(
        read_feed(spark, str(tmp_path), FLAG_FEED), "line_no", *FLAG_FEED.fields
    ) == Counter(
        [
            (2, "AÑO€", "", '"q', " x ", "NULL", "007", "a", "b"),
            (3, "", *[None] * 7),
            (4, "short", *[None] * 7),
            (5, *"1234567", "8;9"),
        ]
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for suffix in ("_1", "_2"):
        write_feed_file(
            tmp_path,
            FLAG_FEED,
            suffix,
            *({"customer_id": str(n)} for n in range(2, 500)),
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        feed_df = read_feed(spark, str(tmp_path), FLAG_FEED)
    assert count_row_occurrences(feed_df, "line_no", "customer_id") == {
        (n, str(n)): 2 for n in range(2, 500)
    }


def test_replayed_feeds_round_trip(spark, awkward, tmp_path):
    deliveries = read_deliveries(awkward)
    write_feed_files(deliveries, str(tmp_path))
    for feed in FEEDS:
        columns = (*feed.fields, "file_name", "line_no")
        replayed_df = read_feed(spark, str(tmp_path), feed)
        assert count_row_occurrences(replayed_df, *columns) == count_row_occurrences(
            deliveries[feed], *columns
        )


def test_quarantine_reports_source_file_and_line_regardless_of_task_size(
    spark, awkward, tmp_path
):
    feed_df = awkward.read(FLAG_FEED.table)
    columns = ("file_name", "line_no", "reason")
    with settings(spark, {TASK_SIZE_SETTING: "2k"}):
        write_feed_files({FLAG_FEED: feed_df}, str(tmp_path))
        replayed_counts = count_row_occurrences(
            rejected_rows(read_feed(spark, str(tmp_path), FLAG_FEED), FLAG_FEED),
            *columns,
        )
    assert len(list_feed_files(spark, str(tmp_path), FLAG_FEED)) == len(
        count_row_occurrences(feed_df, "file_name")
    )
    assert replayed_counts and replayed_counts == count_row_occurrences(
        rejected_rows(feed_df, FLAG_FEED), *columns
    )


@pytest.mark.parametrize("sizes", [[1, 50], [2, 1, 50]])
def test_arrival_split_yields_multiple_batches_despite_large_last_file(spark, sizes):
    days = [day for day, size in enumerate(sizes, 1) for _ in range(size)]
    feed_df = create_feed_df(
        spark, FLAG_FEED, *({"arrived_at": datetime(2010, 12, day)} for day in days)
    )
    assert [
        batch[FLAG_FEED].count()
        for batch in split_by_arrival_time({FLAG_FEED: feed_df}, 3)
    ] == sizes


def test_batches_contain_whole_files_in_arrival_order(awkward):
    feed_df = awkward.read(FLAG_FEED.table)
    batch_arrivals = [
        count_row_occurrences(batch[FLAG_FEED], "arrived_at")
        for batch in split_by_arrival_time({FLAG_FEED: feed_df}, 3)
    ]
    assert sum(batch_arrivals, Counter()) == count_row_occurrences(
        feed_df, "arrived_at"
    )
    assert all(batch_arrivals) and all(
        max(earlier) < min(later)
        for earlier, later in zip(batch_arrivals, batch_arrivals[1:])
    )


@pytest.mark.parametrize(
    "path, error", [("../escaped.csv", ValueError), ("kept", FileExistsError)]
)
def test_replay_rejects_path_traversal_and_overwrites(spark, tmp_path, path, error):
    (tmp_path / "kept").write_text("original")
    lines_df = literal_table(spark, [(path, 1, "x")], INPUT_SCHEMAS["landing_lines"])
    with pytest.raises(error):
        write_line_files(lines_df, str(tmp_path))
    assert (tmp_path / "kept").read_text() == "original"


def test_replace_from_preserves_earlier_partitions_and_drops_stale_ones(
    spark, warehouse, tmp_path
):
    old_df = months(spark, ("old", "201010"), ("old", "201011"), ("old", "201012"))
    warehouse.replace("t", old_df, MONTHLY_LAYOUT)
    october_files = list_data_files(tmp_path / "warehouse/t/month=201010")
    warehouse.replace_from(
        "t", months(spark, ("new", "201011")), MONTHLY_LAYOUT, "201011"
    )
    assert count_row_occurrences(warehouse.read("t")) == Counter(
        [("old", "201010"), ("new", "201011")]
    )
    assert (
        october_files
        and list_data_files(tmp_path / "warehouse/t/month=201010") == october_files
    )

    with pytest.raises(ValueError, match="from 201011 on"):
        warehouse.replace_from(
            "t", months(spark, ("late", "201010")), MONTHLY_LAYOUT, "201011"
        )
    warehouse.replace_from("t", months(spark), MONTHLY_LAYOUT, "201011")
    assert count_row_occurrences(warehouse.read("t")) == Counter([("old", "201010")])


def test_drops_partitions_with_empty_or_special_character_values(spark, warehouse):
    values = ["", "a'b\\", "2010/05", "x=%20"]
    warehouse.replace(
        "t", months(spark, *(("old", value) for value in values)), MONTHLY_LAYOUT
    )
    assert warehouse.partitions("t", "month") == sorted(values)
    warehouse.replace_from("t", months(spark, ("new", "201001")), MONTHLY_LAYOUT, "")
    assert count_row_occurrences(warehouse.read("t")) == Counter([("new", "201001")])


def test_replace_partitions_requires_dynamic_partition_overwrite(spark, warehouse):
    months(spark, ("old", "201010")).write.partitionBy("month").saveAsTable(
        f"{warehouse.name}.t"
    )
    with pytest.raises(ValueError, match="dynamic"):
        warehouse.replace_partitions("t", months(spark, ("new", "201011")))


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    old_df = months(spark, ("old", "201011"))
    new_df = months(spark, ("new", "201011"))
    warehouse.replace("plain", old_df)
    warehouse.replace("monthly", old_df, MONTHLY_LAYOUT)
    with pytest.raises(PySparkException, match="made-up failure"):
        warehouse.replace("plain", with_failing_column(new_df))
    with pytest.raises(PySparkException, match="made-up failure"):
        warehouse.replace_from(
            "monthly", with_failing_column(new_df), MONTHLY_LAYOUT, "201011"
        )
    assert (
        count_row_occurrences(warehouse.read("plain"))
        == count_row_occurrences(warehouse.read("monthly"))
        == count_row_occurrences(old_df)
    )

    warehouse.replace("plain", warehouse.read("plain").union(new_df))
    assert count_row_occurrences(warehouse.read("plain")) == count_row_occurrences(
        old_df
    ) + count_row_occurrences(new_df)
    assert warehouse.tables() == ["monthly", "plain"]


def test_staged_replacement_is_published_only_if_audit_passes(spark, warehouse):
    old_df = months(spark, ("old", "201010"), ("old", "201011"))
    new_df = months(spark, ("new", "201011"), ("new", "201012"))
    warehouse.replace("t", old_df, MONTHLY_LAYOUT)
    with pytest.raises(LookupError), warehouse.replacing("t", new_df, MONTHLY_LAYOUT):
        raise LookupError
    assert warehouse.tables() == ["t"]
    with warehouse.replacing("t", new_df, MONTHLY_LAYOUT) as staged_df:
        assert (
            count_row_occurrences(staged_df),
            count_row_occurrences(warehouse.read("t")),
        ) == (count_row_occurrences(new_df), count_row_occurrences(old_df))
    assert (
        count_row_occurrences(warehouse.read("t"))
        == count_row_occurrences(warehouse.snapshot("t"))
        == count_row_occurrences(new_df)
    )


def test_replace_recovers_from_crash_after_dropping_target(
    spark, warehouse, monkeypatch
):
    warehouse.replace("t", months(spark, ("old", "201011")))

    def drop_then_fail(table):
        Database.drop(warehouse, table)
        if table == "t":
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, "drop", drop_then_fail)
        warehouse.replace("t", months(spark, ("new", "201011")))
    assert (
        count_row_occurrences(warehouse.snapshot("t"), "note")
        == count_row_occurrences(warehouse.read("t"), "note")
        == {("new",): 1}
    )
    assert warehouse.exists("t")
    warehouse.append("t", months(spark))
    assert warehouse.tables() == ["t"]


def test_revise_keeps_reads_consistent_and_recovers_from_crash_during_overwrite(
    spark, warehouse, monkeypatch
):
    old_df = months(
        spark, ("old", ""), ("old", "201010"), ("old", "201011"), ("old", "201012")
    )
    warehouse.replace("t", old_df, MONTHLY_LAYOUT)
    revision_df = (
        warehouse.read("t")
        .filter("month = '201011'")
        .union(months(spark, ("new", "201011")))
    )

    def drop_partition_then_fail(table, df):
        spark.sql(
            f"ALTER TABLE {warehouse.name}.{table} DROP PARTITION (month = '201011')"
        )
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, "_overwrite_partitions", drop_partition_then_fail)
        warehouse.revise("t", revision_df, MONTHLY_LAYOUT, ["", "201011", "201012"])
    expected = Counter([("old", "201010"), ("old", "201011"), ("new", "201011")])
    assert (
        count_row_occurrences(warehouse.read("t"))
        == count_row_occurrences(warehouse.snapshot("t"))
        == expected
    )
    with pytest.raises(ValueError, match="another month"):
        warehouse.revise(
            "t", months(spark, ("stray", "201010")), MONTHLY_LAYOUT, ["201011"]
        )
    assert count_row_occurrences(
        warehouse.read("t")
    ) == expected and warehouse.tables() == ["t"]


def test_partially_written_table_is_treated_as_absent(spark, warehouse):
    df = months(spark, ("first", "201011"))
    with pytest.raises(PySparkException, match="made-up failure"):
        warehouse.create_if_absent("t", with_failing_column(df))
    assert warehouse.create_if_absent("t", df)
    assert not warehouse.create_if_absent("t", months(spark, ("second", "201011")))
    assert count_row_occurrences(warehouse.read("t")) == count_row_occurrences(df)


def test_replace_does_not_overwrite_non_table_directory(spark, warehouse, tmp_path):
    unrelated_file = tmp_path / "warehouse/t/notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("someone else's")
    with pytest.raises(PySparkException, match="LOCATION_ALREADY_EXISTS"):
        warehouse.replace("t", months(spark, ("new", "201011")))
    assert unrelated_file.exists()


def test_append_matches_columns_by_name_and_casts(spark, warehouse):
    warehouse.replace("t", months(spark))
    warehouse.append(
        "t", literal_table(spark, [(201011, "added")], "month int, note string")
    )
    assert count_row_occurrences(warehouse.read("t")) == {("added", "201011"): 1}


def test_scratch_removes_only_its_own_directory(spark):
    retained_df = Scratch(spark).materialize(spark.range(3))
    with Scratch(spark) as scratch:
        scratch.materialize(spark.range(3))
        scratch_dir = Path(urlparse(scratch.path("")).path)
        assert list_data_files(scratch_dir)
    assert not scratch_dir.exists() and retained_df.count() == 3


def test_scratch_scope_cleans_up_its_own_directories_and_databases(spark, warehouse):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = map_concurrently(
            spark, [3], lambda count: materialize(spark.range(count))
        )
        database = Database.in_scratch(spark)
        database.replace("t", scoped_df)
        warehouse.replace("t", scoped_df)
        files = [
            Path(urlparse(uri).path)
            for uri in scoped_df.union(database.read("t")).inputFiles()
        ]
    assert files and not any(file.exists() for file in files)
    assert not spark.catalog.databaseExists(database.name)
    assert unscoped_df.count() == warehouse.read("t").count() == 3


def test_cluster_requires_shared_directory_and_jdbc_config():
    configured_session = make_stub_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    assert shared_folder(make_stub_session("local[2]")).startswith("file:")
    for resolver in (shared_folder, JdbcDatabase.from_session):
        with pytest.raises(RuntimeError, match="every executor"):
            resolver(make_stub_session("local-cluster[2,1,1024]"))


def test_jdbc_recreate_and_partitioned_read_return_each_row_once(spark):
    jdbc_db = JdbcDatabase.from_session(spark)
    codes_df = literal_table(
        spark, zip(["", "a", "a ", "a ", "O'Ñ€", "z"]), "code string"
    )
    for _ in range(2):
        jdbc_db.recreate("staging.codes", codes_df, {"code": 5})
    unsorted_bounds = ["a ", "O'Ñ€", "b"]
    assert count_row_occurrences(
        jdbc_db.read_in_ranges("staging.codes", "code", unsorted_bounds)
    ) == count_row_occurrences(codes_df)


def test_jdbc_table_is_reloaded_after_duplicate_task_commit(spark, monkeypatch):
    jdbc_db = JdbcDatabase.from_session(spark)
    original_write = DataFrameWriter.jdbc
    retry_modes = ["append"]

    def duplicate_first_write(writer, url, table, mode, properties):
        original_write(writer, url, table, mode, properties)
        if retry_modes:
            original_write(writer, url, table, retry_modes.pop(), properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    codes_df = literal_table(spark, zip("ab"), "code string")
    jdbc_db.recreate("staging.codes", codes_df, {"code": 1})
    assert count_row_occurrences(
        jdbc_db.read("staging.codes")
    ) == count_row_occurrences(codes_df)
