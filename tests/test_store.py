"""Stored tables are overwritten atomically, and partitioned tables rewrite only the changed partitions."""

import pytest
from pyspark.sql import functions as F

from meterspark.sources import partitioned
from meterspark.sources.csv_files import read_csv
from meterspark.sources.files import MissingInputError
from meterspark.sources.partitioned import (
    PeriodPartitioning,
    ValuePartitioning,
    PartitionedTable,
)
from meterspark.sources.schemas import READING_KEY, READINGS
from tests.support import (
    parse_timestamp,
    configured,
    get_executed_plan,
    collect_sorted_rows,
    table,
)

JANUARY = (1, 0, parse_timestamp("01-01"), 1.0)
FEBRUARY = (1, 0, parse_timestamp("02-01"), 2.0)


@pytest.fixture
def by_month(spark, store):
    monthly_table = PartitionedTable(
        store, "readings", READINGS, PeriodPartitioning("ts")
    )
    monthly_table.overwrite(table(spark, "readings", [JANUARY, FEBRUARY]))
    return monthly_table


def test_missing_input_error_includes_input_name(spark, store):
    with pytest.raises(MissingInputError, match="'numbers' is not stored"):
        store.read("numbers")
    with pytest.raises(MissingInputError, match="no CSV files at .*numbers"):
        read_csv(spark, f"{store.root}/numbers", READINGS)


def test_overwrite_preserves_snapshot_for_existing_readers(spark, store):
    snapshot_df = store.write("numbers", spark.range(3))
    store.write("numbers", snapshot_df.union(snapshot_df))
    assert (snapshot_df.count(), store.read("numbers").count()) == (3, 6)
    assert store.superseded("numbers") == [f"{store.root}/numbers/v000001"]


def test_failed_write_is_not_visible_to_readers(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.write("numbers", spark.range(100).select(1 / (F.col("id") - 99)))
    assert store.read("numbers").count() == 3
    assert (
        store.write("numbers", spark.range(4)).count()
        == store.read("numbers").count()
        == 4
    )


def test_empty_table_preserves_schema(spark, store):
    empty_df = table(spark, "readings", [])
    store.write("table", empty_df)
    store.write_csv("export", empty_df)
    for stored_df in (store.read("table"), store.read("export")):
        assert (stored_df.schema, stored_df.count()) == (READINGS, 0)


@pytest.mark.parametrize("max_pieces", [2, 16])
def test_upsert_keeps_latest_row_per_key_and_preserves_other_partitions(
    spark, store, monkeypatch, max_pieces
):
    monkeypatch.setattr(partitioned, "MAX_PIECES", max_pieces)
    keyed_table = PartitionedTable(
        store, "readings", READINGS, PeriodPartitioning("ts"), READING_KEY
    )
    other_building_row = (2, *FEBRUARY[1:])
    updated_row = (*FEBRUARY[:3], 9.0)
    march_row = (1, 0, parse_timestamp("03-01"), 3.0)
    keyed_table.overwrite(
        table(spark, "readings", [JANUARY, FEBRUARY, other_building_row])
    )
    january_files = keyed_table.read(["201601"]).inputFiles()
    keyed_table.append(
        table(spark, "readings", [march_row]),
        removed=table(spark, "readings", [FEBRUARY, other_building_row, march_row]),
    )
    keyed_table.append(table(spark, "readings", [updated_row]), "once")
    keyed_table.append(table(spark, "readings", [FEBRUARY]), "once")
    assert collect_sorted_rows(store.read("readings")) == [
        JANUARY,
        updated_row,
        march_row,
    ]
    assert keyed_table.read(["201601"]).inputFiles() == january_files


def test_read_around_prunes_partitions_and_pushes_down_timestamp_filter(
    spark, by_month
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pruned_df = by_month.read_around(table(spark, "readings", [FEBRUARY]))
        assert (collect_sorted_rows(pruned_df), len(pruned_df.inputFiles())) == (
            [FEBRUARY],
            1,
        )
        assert "LessThanOrEqual(ts,2016-02-01" in get_executed_plan(pruned_df)


def test_compaction_does_not_rewrite_large_files(spark, by_month, monkeypatch):
    monkeypatch.setattr(partitioned, "MAX_PIECES", 3)
    by_month.overwrite(
        table(
            spark,
            "readings",
            [(building_id, *JANUARY[1:]) for building_id in range(5000)],
        )
    )
    large_files = set(by_month.read().inputFiles())
    for _ in range(4):
        by_month.append(table(spark, "readings", [JANUARY]))
    assert len(set(by_month.read().inputFiles()) ^ large_files) <= 2
    assert by_month.read().count() == 5004


def test_replace_with_empty_input_clears_partition(spark, by_month):
    by_month.replace(["201601"], table(spark, "readings", []))
    assert collect_sorted_rows(by_month.read()) == [FEBRUARY]


def test_append_new_skips_existing_keys_and_compacts_files(
    spark, by_month, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_PIECES", 2)
    daily_rows = [(1, 0, parse_timestamp(f"01-0{day}"), 1.0) for day in range(1, 5)]
    for row in daily_rows[1:]:
        by_month.append_new(table(spark, "readings", [JANUARY, row, row]), READING_KEY)
    assert collect_sorted_rows(by_month.read()) == [*daily_rows, FEBRUARY]
    assert len(by_month.read(["201601"]).inputFiles()) <= 2


def test_writer_deletes_only_its_own_superseded_files(
    spark, store, by_month, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "KEPT_VERSIONS", 2)
    writer = PartitionedTable(store, "readings", READINGS, PeriodPartitioning("ts"))
    for rows in ([JANUARY, FEBRUARY], [JANUARY], [JANUARY], [JANUARY]):
        writer.replace(
            [f"{row[2]:%Y%m}" for row in rows], table(spark, "readings", rows)
        )
    table_dir = tmp_path / "store" / "readings"
    assert sorted(
        str(path.relative_to(table_dir)) for path in table_dir.glob("*/part=*")
    ) == [
        "v000001/part=201601",
        "v000001/part=201602",
        "v000002/part=201602",
        "v000004/part=201601",
        "v000005/part=201601",
    ]
    assert not list(table_dir.glob("v000003*"))
    assert store.superseded("readings") == [
        f"{table_dir}/v000001",
        f"{table_dir}/v000004",
    ]
    assert collect_sorted_rows(by_month.read()) == [JANUARY, FEBRUARY]


def test_rejects_changed_partitioning(store, by_month):
    with pytest.raises(ValueError, match="is stored ByPeriod"):
        PartitionedTable(store, "readings", READINGS, ValuePartitioning("meter")).read()
