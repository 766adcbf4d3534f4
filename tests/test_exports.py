"""Tests for reading, casting and validating CSV exports. All malformed input is synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.audits.exports import MALFORMED_EXPORT_ROWS, validate
from meterlake.errors import ColumnMismatchError
from meterlake.feeds import YELLOW
from meterlake.queries import reports, steps
from meterlake.reports import revenue
from meterlake.session import create_local_df, session_settings
from meterlake.sources.dataset import Dataset
from meterlake.sources.exports import (
    _first_lines_per_split,
    fleet_trips,
    normalize,
    read_export,
    read_mixed_files,
    parse_csv_texts,
)
from tests.compare import row_multiset

EXPORT_TIMESTAMP = "05/01/2023 12:05:00 PM"


def export(spark, *rows: dict):
    defaults = {
        **dict(
            zip(
                YELLOW.required_fields,
                ["1", "1", "5", EXPORT_TIMESTAMP, EXPORT_TIMESTAMP],
            )
        ),
        "Tip.Amount": "0",
    }
    schema = ", ".join(f"`{name}` STRING" for name in defaults)
    return create_local_df(
        spark, [tuple((defaults | row).values()) for row in rows], schema
    )


@pytest.mark.parametrize("field", YELLOW.required_fields[1:])
def test_malformed_value_becomes_null_or_raises_in_strict_mode(spark, field):
    assert normalize(export(spark, {field: "junk"}), YELLOW).first()[field] is None
    assert (
        normalize(export(spark, {field: ""}), YELLOW, strict=True).first()[field]
        is None
    )
    with pytest.raises(Exception, match=f"malformed {field}: 'junk'"):
        normalize(export(spark, {}, {field: "junk"}), YELLOW, strict=True).collect()


def test_missing_required_column_raises(spark, lake):
    incomplete_df = export(spark, {}).drop("total_amount")
    with pytest.raises(ColumnMismatchError, match="total_amount"):
        normalize(incomplete_df, YELLOW)
    with pytest.raises(ColumnMismatchError, match="total_amount"):
        validate(lake, {YELLOW: incomplete_df})


def test_quarantine_preserves_full_raw_row(spark, lake):
    validate(
        lake,
        {YELLOW: export(spark, {}, {"total_amount": " $5", "passenger_count": ""})},
    )
    assert lake.read(MALFORMED_EXPORT_ROWS).collect() == [
        (
            "yellow",
            "1",
            EXPORT_TIMESTAMP,
            EXPORT_TIMESTAMP,
            " $5",
            "",
            {"Tip.Amount": "0"},
            ["total_amount"],
        )
    ]


def test_export_round_trips_through_csv(spark, datasets, tmp_path):
    export_df = Dataset(spark, datasets["odd"]).export(YELLOW)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    export_df.repartition(3).write.csv(
        str(tmp_path / "csv"), header=True, escape='"', **whitespace_options
    )
    round_trip_df = read_export(spark, str(tmp_path / "csv"))
    assert row_multiset(normalize(round_trip_df, YELLOW)) == row_multiset(
        normalize(export_df, YELLOW)
    )


def test_read_export_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("vendorid,total_amount\n1,20\n")
    (tmp_path / "b.csv").write_text("total_amount,vendorid\n20,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path)).collect()


def test_reading_file_splits_matches_parsing_whole_files(spark, datasets, tmp_path):
    files_df = Dataset(spark, datasets["odd"]).export_files()
    for file in files_df.collect():
        (tmp_path / f"{file.file_id}.csv").write_bytes((file.csv_text or "").encode())
    file_id = F.regexp_extract("file_name", r"(\d+)\.csv$", 1).cast("long")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        parsed_df = read_mixed_files(spark, str(tmp_path)).withColumn(
            "file_name", file_id
        )
        assert row_multiset(parsed_df) == row_multiset(
            parse_csv_texts(files_df.select("file_id", "csv_text"))
        )


def test_both_readers_treat_repeated_header_as_data(spark, tmp_path):
    csv_text = "\n" * 300 + "vendorid,total_amount\n1,20\n" * 100
    (tmp_path / "repeats.csv").write_text(csv_text)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        parsed_df = read_mixed_files(spark, str(tmp_path)).drop("file_name")
    assert row_multiset(parsed_df) == row_multiset(
        parse_csv_texts(create_local_df(spark, [(csv_text,)], "csv_text STRING"))
    )
    assert row_multiset(parsed_df.select("vendorid")) == {
        ("1",): 100,
        ("vendorid",): 99,
    }


def test_header_scan_stops_after_first_batch_of_full_split():
    split_columns = {
        "file_name": ["a"] * 2,
        "split_start": [0] * 2,
        "fills_task": [True] * 2,
    }
    batches = (
        pa.record_batch({**split_columns, "line_id": [n, n + 1]})
        for n in range(0, 100, 2)
    )
    assert [
        batch["line_id"].to_pylist() for batch in _first_lines_per_split(batches)
    ] == [[0]]
    assert len(list(batches)) == 49


@pytest.mark.parametrize(("second", "mean"), [("0.15", "0.12"), ("0.17", "0.14")])
def test_mean_rounds_half_to_even(spark, second, mean):
    june_row = {YELLOW.dropoff: "06/01/2023 12:05:00 PM", "total_amount": second}
    exports = {YELLOW: export(spark, {"total_amount": "0.10"}, june_row)}
    trips_df = fleet_trips(exports, amount_type=revenue.EXACT_AMOUNT_TYPE)
    assert revenue.format_stats(revenue.monthly_stats(trips_df)).first().mean == mean


def test_describe_column_matches_summary_stats(spark, data_dir):
    summary_rows = reports.describe_column(spark, data_dir).collect()
    expected_stats = steps.summary_stats(spark, data_dir).first().asDict()
    assert {row.summary: row.value for row in summary_rows} == pytest.approx(
        expected_stats
    )
    for row in summary_rows:
        assert (row.total_amount_sum and float(row.total_amount_sum)) == row.value
