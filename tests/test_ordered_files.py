"""Tests that sorted writes shuffle only when the input is not already sorted."""

from __future__ import annotations

from unittest.mock import patch

import pandas as pd
import pytest
from railcast.operators import ordered_files
from railcast.operators.ordered_files import write_sorted
from railcast.plans.exports import export_sorted_months


@pytest.fixture
def shuffling_writer():
    with patch.object(
        ordered_files, "sorted_writer", wraps=ordered_files.sorted_writer
    ) as writer_spy:
        yield writer_spy


def make_stop_keys(journey_ids, stop_numbers=range(50)) -> list[tuple[int, int]]:
    return [
        (journey_id, stop_number)
        for journey_id in journey_ids
        for stop_number in stop_numbers
    ]


@pytest.mark.parametrize(
    ("files", "is_shuffled"),
    [
        (
            [make_stop_keys([2, 3]), make_stop_keys(range(4, 12)), make_stop_keys([0])],
            False,
        ),
        ([make_stop_keys([0, 2]), make_stop_keys([1, 3])], True),
        ([make_stop_keys([1, 0]), make_stop_keys([2, 3])], True),
        ([make_stop_keys([0, 1]), make_stop_keys([1, 2], range(50, 99))], True),
    ],
    ids=["ranges", "interleaved", "unsorted", "divided journey"],
)
def test_write_sorted_shuffles_unless_files_are_sorted_and_range_partitioned(
    spark, tmp_path, shuffling_writer, files, is_shuffled
):
    for index, stops in enumerate(files):
        pd.DataFrame(stops, columns=["journey", "stop"]).assign(
            source_id="a"
        ).to_parquet(tmp_path / f"{index}.in")
    write_sorted(
        spark.read.parquet(f"{tmp_path}/*.in"),
        f"{tmp_path}/out",
        "journey",
        "stop",
        format="parquet",
    )

    output_pdfs = [
        pd.read_parquet(path)
        for path in sorted(tmp_path.glob("out/source_id=a/part-*"))
    ]
    expected = sorted(stop for stops in files for stop in stops)
    assert (
        list(pd.concat(output_pdfs)[["journey", "stop"]].itertuples(index=False))
        == expected
    )
    assert sum(pdf.journey.nunique() for pdf in output_pdfs) == len(dict(expected))
    assert shuffling_writer.called == is_shuffled
