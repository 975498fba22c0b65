"""Test exactly-once ingestion of a CSV folder, whose loaded and corrected data can feed the cleaning stage."""

import pytest

from meterspark.plans import deliveries
from meterspark.plans.deliveries import QUARANTINE_TABLE, load_deliveries
from meterspark.sources.files import MissingInputError
from tests.support import parse_timestamp, configured, collect_sorted_rows, table


def make_csv_line(building_id, value, day="07-01"):
    return f"{building_id},3,2016-{day} 00:00:00,{value}"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_preserves_line_numbers_across_file_splits(spark, store, inbox):
    (inbox / "long.csv").write_text(
        "".join(f"{make_csv_line(i, 1) if i % 70 else i}\n" for i in range(1, 1000))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        load_deliveries(inbox, store)
    assert collect_sorted_rows(
        store.read(QUARANTINE_TABLE), "line_number", "raw_line"
    ) == [(i, str(i)) for i in range(70, 1000, 70)]


def test_accepts_empty_folder_and_raises_on_missing_folder(store, inbox):
    assert load_deliveries(inbox, store).isEmpty()
    with pytest.raises(MissingInputError, match="no folder of deliveries"):
        load_deliveries(inbox / "elsewhere", store)
