from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from homeledger.sources import files
from homeledger.sources.landed import Sources, SourceSchemaError
from homeledger.sources.schemas import LOADS, MEMBERSHIPS
from homeledger.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from homeledger.sources.stored import StoredTable, replace_folder
from tests.compare import table, collect_tuples
from tests.markets import day

FEED = "reviewed_duplicates"
ROW = {"property_code": 1, "duplicate_group_id": 2, "_dlt_load_id": "3", "_dlt_id": "4"}
ROW_WITHOUT_GROUP_ID = {
    name: value for name, value in ROW.items() if name != "duplicate_group_id"
}


def make_feed_sources(spark, folder, *rows):
    for index, row in enumerate(rows):
        pq.write_table(pa.Table.from_pylist([row]), folder / f"{index}.parquet")
    return Sources(spark, {FEED: str(folder)})


def test_extra_columns_are_ignored(spark, tmp_path):
    df = make_feed_sources(spark, tmp_path, {"note": "extra", **ROW}).read(FEED)
    assert df.dtypes == list(MEMBERSHIPS.items())
    assert collect_tuples(df) == [(1, 2, "3", "4")]


@pytest.mark.parametrize("access", [Sources.read, Sources.stream])
def test_missing_column_raises_schema_error(access, spark, tmp_path):
    with pytest.raises(SourceSchemaError, match="duplicate_group_id is missing"):
        access(make_feed_sources(spark, tmp_path, ROW_WITHOUT_GROUP_ID), FEED)


def test_column_type_mismatch_raises_schema_error(spark, tmp_path):
    with pytest.raises(SourceSchemaError, match="property_code is double"):
        make_feed_sources(spark, tmp_path, ROW | {"property_code": 1.0}).read(FEED)


def test_id_columns_accept_strings_and_narrow_integers(spark, tmp_path):
    row = ROW | {"property_code": "007", "duplicate_group_id": pa.scalar(2, pa.int32())}
    df = make_feed_sources(spark, tmp_path, row).read(FEED)
    assert collect_tuples(df) == [("007", 2, "3", "4")] and df.dtypes[1][1] == "bigint"


def test_naive_timestamp_is_read_as_utc(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    naive_timestamp = datetime(1970, 1, 1, second=1, microsecond=5)
    load = dict.fromkeys(LOADS, "x") | {"status": 0, "inserted_at": naive_timestamp}
    pq.write_table(pa.Table.from_pylist([load]), tmp_path / "loads.parquet")
    loads_df = Sources.in_folder(spark, str(tmp_path)).read("loads")
    assert collect_tuples(loads_df, F.unix_micros("inserted_at")) == [(1_000_005,)]


def test_column_missing_from_older_files_is_read_as_null(spark, tmp_path):
    df = make_feed_sources(spark, tmp_path, ROW_WITHOUT_GROUP_ID, ROW).read(FEED)
    assert collect_tuples(df, "duplicate_group_id") == [(None,), (2,)]


def test_reads_source_from_catalog_table(spark):
    memberships_df = spark.createDataFrame(
        pa.Table.from_pylist([ROW | {"note": "extra"}])
    )
    memberships_df.createOrReplaceTempView("seats")
    assert collect_tuples(Sources(spark, {FEED: "table:seats"}).read(FEED)) == [
        (1, 2, "3", "4")
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_tuples(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(1))
        assert exists_on_disk(scoped_df)
    assert exists_on_disk(unscoped_df) and not exists_on_disk(scoped_df)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text_atomically(spark, f"{tmp_path}/note", "première")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, f"{tmp_path}/note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "première"


class TestStoredTable:
    @pytest.fixture
    def stored(self, spark, tmp_path):
        return StoredTable(spark, str(tmp_path / "table"), partition_by="day")

    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: table(
            spark, [(day(n), v) for n, v in pairs], "day date, value long"
        )

    def test_read_before_first_write_raises_unless_schema_is_given(self, stored):
        with pytest.raises(FileNotFoundError):
            stored.read()
        assert stored.read(or_empty="value long").count() == 0

    def test_empty_table_preserves_schema(self, stored, rows):
        empty_df = stored.replace(rows((1, 1))).replace(rows()).read()
        assert (empty_df.dtypes, empty_df.count()) == (rows().dtypes, 0)

    def test_table_can_be_overwritten_by_query_that_reads_it(self, stored, rows):
        stored.replace(rows((1, 1), (2, 2)))
        stored.replace(stored.read().withColumn("value", F.col("value") * 10))
        assert collect_tuples(stored.read()) == [(day(1), 10), (day(2), 20)]

    def test_failed_write_leaves_table_unchanged(self, stored, rows):
        stored.replace(rows((1, 1)))
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            stored.replace(
                stored.read().withColumn("value", F.expr("1 DIV (value - 1)"))
            )
        assert collect_tuples(stored.read()) == [(day(1), 1)]

    def test_partition_overwrite_does_not_rewrite_other_partitions(self, stored, rows):
        original_files = set(stored.replace(rows((1, 1), (2, 2))).read().inputFiles())
        updated_df = stored.replace_partitions(rows((2, 20), (3, 30))).read()
        assert collect_tuples(updated_df) == [(day(1), 1), (day(2), 20), (day(3), 30)]
        assert [
            "2024-01-01" in path
            for path in original_files & set(updated_df.inputFiles())
        ] == [True]

    def test_appends_are_compacted_without_data_loss(self, stored, rows, monkeypatch):
        monkeypatch.setattr("homeledger.sources.stored._MOST_APPENDS", 2)
        for batch_id in range(5):
            stored.append(rows((1, batch_id)), label=f"batch {batch_id}")
        assert collect_tuples(stored.read(), "value") == [
            (batch_id,) for batch_id in range(5)
        ]
        assert (stored.version().label, len(stored.version().folders)) == ("batch 4", 1)

    def test_parquet_read_returns_only_current_rows_and_previous_run_is_archived(
        self, spark, stored, rows
    ):
        stored.replace(rows((1, 1), (2, 2)))
        next_run_table = StoredTable(spark, stored.path, partition_by="day")
        next_run_table.replace_partitions(rows((2, 20)))
        assert collect_tuples(spark.read.parquet(stored.path), "value") == [(1,), (20,)]
        next_run_table.replace(rows((3, 30)))
        assert collect_tuples(spark.read.parquet(stored.path), "value") == [(30,)]
        superseded_rows = [
            collect_tuples(spark.read.parquet(f), "value")
            for f in stored.superseded_folders()
        ]
        assert superseded_rows == [[(2,)], [(1,)]]

    def test_writer_deletes_only_its_own_superseded_writes(self, stored, rows):
        stored.replace(rows((1, 1)))
        Path(stored.path, "_notes.txt").touch()
        (folder,) = stored.replace(rows((1, 2))).version().folders
        remaining_entries = sorted(path.name for path in Path(stored.path).iterdir())
        assert remaining_entries == [
            "_notes.txt",
            "_versions",
            folder.partition("/")[0],
        ]


def test_replace_folder_is_atomic(spark, tmp_path):
    folder = f"{tmp_path}/sheet"
    replace_folder(spark.range(3), folder, "csv")
    replace_folder(spark.range(5, 7), folder, "csv")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace_folder(spark.range(3).selectExpr("1 DIV id"), folder, "csv")
    lines = "".join(file.read_text() for file in Path(folder).glob("*.csv")).split()
    assert sorted(lines) == ["5", "6"]
