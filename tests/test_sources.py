"""Tests for reading, writing and storing tables."""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd
import pytest

from railcast.operators.profiling import infer_narrowest_types
from railcast.plans.exports import (
    combine_training_months,
    export_training_sample,
    narrow_column_types,
)
from railcast.plans.imports import (
    import_station_file,
    import_stop_files,
    import_training_files,
    import_upload_folder,
)
from railcast.plans.ingestion import ingest_stop_events, sequence_rejects
from railcast.plans.samples import prepare_sequence_dataset
from railcast.sources.files import VersionedJsonStore, read_json
from railcast.sources.schemas import STOP_FIELDS, TRAINING_FIELDS, SchemaError
from railcast.sources.store import PartitionedTable
from railcast.sources.tables import read_table
from railcast.sources.workspace import shared_folder
from railcast.streaming import daily
from railcast.streaming.daily import DailyTable
from tests.comparison import get_column_values, rows
from tests.faults import stopped_before_committing, unreadable
from tests.railway import NAN, journey, stations, make_training_journey, write_tables

FIELDS = {"source_id": "string", "key": "bigint", "value": "string"}


def make_dataframe(spark, *records):
    return spark.createDataFrame(
        list(records), "source_id string, key bigint, value string"
    )


def read_csv_in_file_order(csv_dir) -> pd.DataFrame:
    return pd.concat(pd.read_csv(path) for path in sorted(csv_dir.glob("*.csv")))


def test_read_table_rejects_missing_or_mistyped_columns(spark, tmp_path):
    pd.DataFrame({"site_id": ["a"], "latitude": [1.0]}).to_parquet(
        tmp_path / "weather_sites.parquet"
    )
    with pytest.raises(
        SchemaError, match="site_id is string, expected bigint; longitude is missing"
    ):
        read_table(spark, str(tmp_path), "weather_sites")


def test_read_table_upcasts_narrow_types_and_ignores_column_case(spark, tmp_path):
    sites_pdf = pd.DataFrame({"SITE_ID": [7], "Latitude": [1.5], "longitude": [4]})
    narrow_pdf = sites_pdf.astype(
        {"SITE_ID": "int8", "Latitude": "float32", "longitude": "int16"}
    )
    narrow_pdf.to_parquet(tmp_path / "weather_sites.parquet")
    assert rows(read_table(spark, str(tmp_path), "weather_sites")) == [(7, 1.5, 4.0)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_monthly_import_preserves_row_order_and_is_idempotent(spark, tmp_path):
    def write_stop_file(name: str, stops: list[dict]) -> None:
        pd.DataFrame(stops, columns=list(STOP_FIELDS)).rename(
            columns=str.upper
        ).to_parquet(tmp_path / name)

    source_glob = str(tmp_path / "*.parquet")
    data_dir = str(tmp_path / "tables")
    write_stop_file(
        "raw stops_202401.parquet",
        journey(1, "2024-01-05 08:00", [3, 1, 2], [0, 5, None]),
    )
    january_rows = rows(import_stop_files(spark, data_dir, source_glob))
    write_stop_file(
        "raw stops_202402.parquet", journey(1, "2024-02-05 08:00", [9, 8], delay_arr=1)
    )
    stops_df = import_stop_files(spark, data_dir, source_glob)

    expected = [
        ("202401", 3, None),
        ("202401", 1, 5),
        ("202401", 2, None),
        ("202402", 9, 1),
        ("202402", 8, 1),
    ]
    assert (
        rows(stops_df, "source_id", "ptcar_no", "delay_arr", order=["row_order"])
        == expected
    )
    assert rows(stops_df)[:3] == january_rows
    write_stop_file("undated.parquet", [])
    with pytest.raises(ValueError, match="undated"):
        import_stop_files(spark, data_dir, source_glob)


def test_training_import_resolves_columns_by_name(spark, tmp_path):
    pdf = pd.DataFrame(make_training_journey("202307", 4, [12, -3])).drop(
        columns="source_id"
    )
    pdf[pdf.columns[::-1]].astype(float).to_csv(
        tmp_path / "train_202307.csv", index=False
    )
    imported_df = import_training_files(
        spark, str(tmp_path / "tables"), str(tmp_path / "*.csv")
    )
    assert rows(imported_df, order=["current_stop_number"]) == [
        ("202307", *row) for row in pdf.to_numpy()
    ]


def test_read_table_supports_month_partitions_and_empty_directories(
    spark, small_dir, tmp_path
):
    df = read_table(spark, small_dir, "training_rows")
    df.write.partitionBy("source_id").parquet(str(tmp_path / "training_rows.parquet"))
    assert rows(read_table(spark, str(tmp_path), "training_rows")) == rows(df)
    (tmp_path / "stations.parquet").mkdir()
    assert read_table(spark, str(tmp_path), "stations").collect() == []


def test_station_import_preserves_row_order(spark, tmp_path):
    pd.DataFrame(stations([5, 1, 5])).to_parquet(tmp_path / "points.parquet")
    assert get_column_values(
        import_station_file(spark, str(tmp_path), str(tmp_path / "points.parquet")),
        "ptcar_id",
    ) == [5, 1, 5]


def test_upload_import_preserves_line_order_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    lines = [f"line {number}" for number in range(200)]
    (tmp_path / "upload").mkdir()
    (tmp_path / "upload/a.csv").write_text("\n".join(lines[:150]))
    (tmp_path / "upload/b.csv").write_text("\n".join(lines[150:]))
    assert (
        get_column_values(
            import_upload_folder(session, str(tmp_path), str(tmp_path / "upload")),
            "line",
        )
        == lines
    )


def test_rows_with_invalid_journey_key_are_quarantined_with_raw_values(spark, tmp_path):
    stops = [
        *journey(1, "2024-01-05 08:00"),
        *journey(2, "2024-01-05 08:00", [1], datdep="2024-01-05"),
    ]
    data_dir = write_tables(tmp_path / "in", stop_events=stops)
    ingest_stop_events(spark, data_dir, str(tmp_path / "out"))
    output_dir = tmp_path / "out/ingested_stops"
    assert (
        spark.read.parquet(f"{output_dir}/destination=stops/source_id=202401").count()
        == 7
    )
    assert rows(
        spark.read.parquet(f"{output_dir}/destination=quarantine"), "raw.datdep"
    ) == [("2024-01-05",)]
    with pytest.raises(Exception, match="already exists"):
        ingest_stop_events(spark, data_dir, str(tmp_path / "out"))


def test_bad_lines_are_reported_for_first_five_rejected_journeys(spark, tmp_path):
    # Inject the non-numeric value 'abc' so that all seven journeys are rejected.
    lines = [
        "journey_id,month",
        *(
            f"{journey_id},{value}"
            for journey_id in range(7)
            for value in [*"123456789", "abc"]
        ),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        training_lines=[{"file_name": "a.csv", "line": line} for line in lines],
    )
    sequence_rejects(spark, data_dir, str(tmp_path / "out"))
    assert read_json(spark, str(tmp_path / "out/report.json"))["rejected_journeys"] == 7
    assert get_column_values(
        spark.read.parquet(str(tmp_path / "out/bad_lines")), "line"
    ) == [f"{n},abc" for n in range(5)]


def test_exports_are_written_in_position_order(strict_spark, odd_dir, tmp_path):
    combined_df = combine_training_months(strict_spark, odd_dir, str(tmp_path))
    assert read_csv_in_file_order(tmp_path / "combined")["position"].tolist() == list(
        range(combined_df.count())
    )

    export_training_sample(strict_spark, odd_dir, str(tmp_path), sample_rows=55)
    sample_pdf = read_csv_in_file_order(tmp_path / "sample")
    key = ["journey_id", "current_stop_number"]
    assert list(sample_pdf.columns) == list(TRAINING_FIELDS)
    assert (
        list(sample_pdf[key].itertuples(index=False, name=None))
        == rows(combined_df, *key, order=["position"])[:55]
    )


@pytest.mark.parametrize("job", [combine_training_months, prepare_sequence_dataset])
def test_combining_months_raises_if_one_lacks_a_column(spark, tmp_path, job):
    records = [
        *make_training_journey("202307", 0, [1]),
        *make_training_journey("202312", 0, [1], temperature=None),
    ]
    with pytest.raises(SchemaError, match="202312 lacks temperature"):
        job(spark, write_tables(tmp_path, training_rows=records))


def test_infers_narrowest_lossless_type(spark):
    cases = {
        127.0: "tinyint",
        128.0: "smallint",
        -129.0: "smallint",
        32768.0: "int",
        2.0**31: "bigint",
    }
    cases |= dict.fromkeys([2.0**63, 0.5, float("inf"), NAN], "double")
    df = spark.createDataFrame(
        list(zip("abcdefghi", cases)), "source_id string, x double"
    )
    assert get_column_values(
        infer_narrowest_types(df, ["x"]), "narrow_type", "source_id"
    ) == list(cases.values())


def test_column_types_are_narrowed_per_month(spark, tmp_path):
    records = [
        *make_training_journey("202307", 0, [1]),
        *make_training_journey("202312", 0, [300]),
    ]
    narrow_column_types(
        spark,
        write_tables(tmp_path / "in", training_rows=records),
        str(tmp_path / "out"),
    )
    partitions = {
        path.parent.name: pd.read_parquet(path)
        for path in (tmp_path / "out").rglob("*.parquet")
    }
    dtypes = {
        month: str(pdf["arrival_delay_seconds"].dtype)
        for month, pdf in partitions.items()
    }
    assert dtypes == {"source_id=202307": "int8", "source_id=202312": "int16"}


def test_json_store_finds_latest_version_and_rejects_overwrites(spark, tmp_path):
    store = VersionedJsonStore(spark, str(tmp_path))
    for version in range(1, 12):
        assert store.last_number() == version - 1
        store.write(version, {"number": version})
    with pytest.raises(FileExistsError):
        store.write(5, {})
    assert store.read(5) == {"number": 5}


def test_writes_are_idempotent_and_visible_only_after_commit(spark, tmp_path):
    def open_table() -> PartitionedTable:
        return PartitionedTable(spark, str(tmp_path), FIELDS, "source_id")

    initial_rows = [("", 1, "x"), ("007", 2, "x"), ("a=b/c *", 3, "x")]
    open_table().write(make_dataframe(spark, *initial_rows), "feed", 0)
    with stopped_before_committing("commits/2.json"):
        open_table().write(make_dataframe(spark, ("007", 4, "y")), "feed", 1)
    assert rows(open_table().read()) == initial_rows

    for sequence_number in (0, 1, 1):
        open_table().write(
            make_dataframe(spark, ("007", 4, "y")), "feed", sequence_number
        )
    assert rows(open_table().read(["007", "absent"]), "key") == [(2,), (4,)]
    open_table().replace_partitions(
        make_dataframe(spark, ("", 5, "z")), ["", "a=b/c *"], "repair"
    )
    assert rows(open_table().read(), "key") == [(2,), (4,), (5,)]


def test_day_partition_is_compacted_after_max_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(daily, "MAX_APPENDS", 2)
    table = DailyTable(spark, str(tmp_path), {"key": "bigint"})
    file_counts = []
    for key in range(5):
        table.write(
            key, spark.range(1).selectExpr(f"{key}L AS key", "'2024-01-05' AS day")
        )
        file_counts.append(len(table.read().inputFiles()))
    assert (get_column_values(table.read(), "key", "key"), file_counts) == (
        list(range(5)),
        [1, 2, 1, 2, 1],
    )


def test_upsert_applies_each_batch_once_and_skips_unaffected_partitions(
    spark, tmp_path
):
    def upsert(batch_id: int, *records) -> list[str]:
        updates_df = make_dataframe(spark, *records).withColumnRenamed(
            "source_id", "day"
        )
        return table.upsert(batch_id, updates_df, ["key"])

    table = DailyTable(spark, str(tmp_path), {"key": "bigint", "value": "string"})
    assert upsert(0, ("mon", 1, "old"), ("tue", 2, "old"), ("tue", 3, "old")) == [
        "mon",
        "tue",
    ]
    with unreadable(tmp_path, "day=mon"):
        upsert(1, ("tue", 2, "new"), ("wed", 4, "new"))
    upsert(1, ("tue", 2, "replayed"))
    assert rows(table.read(), "key", "value") == [
        (1, "old"),
        (2, "new"),
        (3, "old"),
        (4, "new"),
    ]
