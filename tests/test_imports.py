"""Test monthly file imports: ordering, file scan counts and recovery from interruptions."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from railcast.plans.imports import import_stop_files
from railcast.sources import monthly_imports
from railcast.sources.deliveries import (
    ROWS_PER_FILE,
    MonthlyFile,
    list_monthly_files,
    read_monthly_files,
)
from railcast.sources.monthly_imports import number_sources
from railcast.sources.schemas import STOP_FIELDS, SchemaError
from railcast.sources.tables import read_table
from tests.comparison import get_file_mtimes, rows
from tests.faults import stopped_before_committing
from tests.railway import make_dataframe, journey


@pytest.fixture
def deliver(tmp_path):
    (tmp_path / "files").mkdir()

    def write_monthly_files(
        *sources: str, route=(3, 1, 2), transform=lambda pdf: pdf
    ) -> str:
        stops_pdf = pd.DataFrame(
            journey(1, "2024-01-05 08:00", route), columns=list(STOP_FIELDS)
        )
        for source in sources:
            transform(stops_pdf).to_parquet(
                tmp_path / f"files/stops_{source}.parquet", row_group_size=50
            )
        return str(tmp_path / "files")

    return write_monthly_files


def collect_ordered_stops(stops_df) -> list[tuple]:
    return rows(stops_df, "source_id", "file_position", "ptcar_no", order=["row_order"])


def expected(*sources: str, route=(3, 1, 2)) -> list[tuple]:
    return [(source, *stop) for source in sorted(sources) for stop in enumerate(route)]


@pytest.mark.parametrize("seed", range(5))
def test_source_ordinals_follow_name_order_regardless_of_arrival_order(seed):
    rng = random.Random(seed)
    months = [
        f"{year}{month:02}" for year in range(2015, 2025) for month in range(1, 13)
    ]
    sources = [
        *months,
        *(f"{month}b" for month in months[::7]),
        "",
        "0",
        "999999",
        "extra",
        "é",
    ]
    rng.shuffle(sources)
    ordinals = {}
    while sources:
        previous, ordinals = ordinals, number_sources(
            [sources.pop() for _ in sources[: rng.randint(1, 4)]], ordinals
        )
        assert previous.items() < ordinals.items()
    by_name = [ordinals[source] for source in sorted(ordinals)]
    assert (
        by_name == sorted(set(by_name))
        and 0 <= by_name[0]
        and (by_name[-1] + 1) * ROWS_PER_FILE < 2**63
    )


def test_number_sources_raises_when_no_ordinal_preserves_sort_order():
    with pytest.raises(ValueError, match="b no longer fits"):
        number_sources(["b"], {"a": 7, "c": 8})


def test_late_arriving_files_sort_by_name_without_rewriting_existing_files(
    spark, tmp_path, deliver
):
    import_stop_files(spark, str(tmp_path), deliver("202401", "202403"))
    initial_mtimes = get_file_mtimes(tmp_path / "stop_events.parquet")
    late_sources = ("202402b", "202402", "", "a b+c%20[é]*")
    assert collect_ordered_stops(
        import_stop_files(spark, str(tmp_path), deliver(*late_sources))
    ) == expected("202401", "202403", *late_sources)
    assert (
        initial_mtimes.items()
        < get_file_mtimes(tmp_path / "stop_events.parquet").items()
    )


def test_read_monthly_files_uses_one_scan_per_schema(spark, deliver, capsys):
    months = [
        f"{year}{month:02}" for year in range(2015, 2025) for month in range(1, 13)
    ]
    deliver(*months)
    input_dir = deliver(
        "202501", transform=lambda pdf: pdf.astype({"ptcar_no": float}).iloc[:, ::-1]
    )
    files = [
        MonthlyFile(uri, source, int(source))
        for source, uri in list_monthly_files(spark, input_dir).items()
    ]
    stops_df = read_monthly_files(spark, files)
    stops_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 2
    indexed_df = stops_df.selectExpr(
        "*", f"row_order % {ROWS_PER_FILE} AS file_position"
    )
    assert collect_ordered_stops(indexed_df) == expected(*months, "202501")


def test_missing_column_in_one_file_aborts_entire_import(spark, tmp_path, deliver):
    deliver("202401")
    with pytest.raises(SchemaError, match="stops_202402.parquet lacks circ_typ"):
        import_stop_files(
            spark,
            str(tmp_path),
            deliver("202402", transform=lambda pdf: pdf.drop(columns="circ_typ")),
        )
    assert not (tmp_path / "stop_events.parquet").exists()


def test_import_interrupted_before_commit_exposes_no_rows_and_succeeds_on_retry(
    spark, tmp_path, deliver
):
    with stopped_before_committing("_imports/1.json"):
        import_stop_files(spark, str(tmp_path), deliver("202401", "202402"))
    assert read_table(spark, str(tmp_path), "stop_events").count() == 0
    assert collect_ordered_stops(
        import_stop_files(spark, str(tmp_path), deliver())
    ) == expected("202401", "202402")


def test_partially_moved_partition_is_completed_on_retry(spark, tmp_path, deliver):
    def move_one_file_then_fail(_, path: str, target: str) -> None:
        first_file, *remaining_files = (tmp_path / path).glob("part-*")
        assert remaining_files
        (tmp_path / target).mkdir()
        first_file.rename(tmp_path / target / first_file.name)
        raise InterruptedError

    session = spark.newSession()
    route = range(200, 0, -1)
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monthly_imports, "move", move_one_file_then_fail)
        import_stop_files(
            session, str(tmp_path), deliver("202401", "202402", route=route)
        )
    assert collect_ordered_stops(
        import_stop_files(spark, str(tmp_path), deliver())
    ) == expected("202401", "202402", route=route)


def test_import_preserves_externally_written_partitions(spark, tmp_path, deliver):
    existing_df = make_dataframe(
        spark, "stop_events", journey(1, "2024-01-05 08:00", [9])
    )
    existing_df.write.parquet(
        str(tmp_path / "stop_events.parquet"), partitionBy="source_id"
    )
    stops_df = import_stop_files(spark, str(tmp_path), deliver("202401", "202402"))
    assert collect_ordered_stops(stops_df) == [("202401", 0, 9), *expected("202402")]
