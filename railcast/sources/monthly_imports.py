"""Incremental, exactly-once import of whole monthly files into input tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from itertools import groupby
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from railcast.session import UNSORTED_WRITES, configured
from railcast.sources.deliveries import ROWS_PER_FILE, MonthlyFile
from railcast.sources.files import VersionedJsonStore, exists, list_names, move

_N_NUMBERS = 2**63 // ROWS_PER_FILE

# Sequence number gap between consecutive months, and files added at either end. Leaves room for late-arriving files.
_SPACING = 2048
_FIRST_MONTH_NUMBER = 1_000_000


def _month_number(source: str) -> int | None:
    if not re.fullmatch(r"(19|20|21)[0-9]{2}(0[1-9]|1[0-2])", source):
        return None
    return _FIRST_MONTH_NUMBER + _SPACING * (
        12 * (int(source[:4]) - 1900) + int(source[4:])
    )


def _get_number_bounds(source: str, numbers: Mapping[str, int]) -> tuple[int, int]:
    lower = max(
        (number for other, number in numbers.items() if other < source), default=-1
    )
    return lower, min(
        (number for other, number in numbers.items() if other > source),
        default=_N_NUMBERS,
    )


def number_sources(
    new_sources: Iterable[str], existing_numbers: Mapping[str, int]
) -> dict[str, int]:
    """Assign sequence numbers in source name order, preserving ``existing_numbers`` so that no row is rewritten.

    A month gets its calendar-based number if that preserves the order. Other sources are spaced evenly in their gap.
    """
    numbers, new_sources = dict(existing_numbers), sorted(new_sources)
    for source in new_sources:
        lower, upper = _get_number_bounds(source, numbers)
        if (number := _month_number(source)) and lower + len(
            new_sources
        ) < number < upper - len(new_sources):
            numbers[source] = number

    gaps = [
        (_get_number_bounds(source, numbers), source)
        for source in new_sources
        if source not in numbers
    ]
    for (lower, upper), group in groupby(gaps, lambda gap: gap[0]):
        sources = [source for _, source in group]
        range_size = _SPACING * (len(sources) + 1)
        if lower < 0:
            upper = _N_NUMBERS // 2 if upper == _N_NUMBERS else upper
            lower = max(lower, upper - range_size)
        elif upper == _N_NUMBERS:
            upper = min(upper, lower + range_size)
        step = (upper - lower) // (len(sources) + 1)
        if step < 1:
            raise ValueError(
                f"{sources[0]} no longer fits between its neighbours; import all files into a new table"
            )
        numbers |= {
            source: lower + step * position
            for position, source in enumerate(sources, 1)
        }
    return numbers


class MonthlyImporter:
    """Imports monthly files into a plain Parquet table partitioned by ``source_id``.

    An import stages its partitions, writes a commit record, then moves them into the table. If interrupted before the
    commit, it is invisible to readers and is redone; if interrupted after, the next import completes it.
    """

    def __init__(self, spark: SparkSession, table: str) -> None:
        # Readers skip the staging directory because its name begins with an underscore.
        self._spark = spark
        self._table = table
        self._aside = f"{table}/_imports"
        self._records = VersionedJsonStore(spark, self._aside)

    def add(
        self,
        files: Mapping[str, str],
        read_files: Callable[[list[MonthlyFile]], DataFrame],
        get_initial_numbers: Callable[[], dict[str, int]],
    ) -> None:
        """Import the ``files`` (keyed by source ID) that are not yet in the table, loading them with ``read_files``.

        Before the first import, ``get_initial_numbers`` supplies the numbers of any sources already in the table.
        """
        version = self._records.last_number()
        existing_numbers = (
            self._complete(self._records.read(version))
            if version
            else get_initial_numbers()
        )
        if new_sources := [
            source for source in files if source not in existing_numbers
        ]:
            record = {
                "attempt": f"attempt-{uuid4().hex}",
                "numbers": number_sources(new_sources, existing_numbers),
            }
            df = read_files(
                [
                    MonthlyFile(files[source], source, record["numbers"][source])
                    for source in new_sources
                ]
            )
            with configured(self._spark, UNSORTED_WRITES):
                df.write.parquet(
                    f"{self._aside}/{record['attempt']}", partitionBy="source_id"
                )
            self._records.write(version + 1, record)
            self._complete(record)

    def _complete(self, record: dict) -> dict[str, int]:
        staging_dir = f"{self._aside}/{record['attempt']}"
        for partition in list_names(self._spark, staging_dir):
            if partition.startswith("source_id="):
                # Object stores move a directory file by file, so an interrupted move may have left files in staging.
                target_exists = exists(self._spark, f"{self._table}/{partition}")
                remaining_files = [
                    f"{partition}/{name}"
                    for name in list_names(self._spark, f"{staging_dir}/{partition}")
                ]
                for path in remaining_files if target_exists else [partition]:
                    move(self._spark, f"{staging_dir}/{path}", f"{self._table}/{path}")
        return record["numbers"]
