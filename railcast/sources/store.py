"""Mutable Parquet tables with atomic commits, for jobs that must recover from a failure at any point.

Each write goes to a new directory and becomes visible only once a commit manifest references it. Output from an
interrupted job is never read, so no file is ever overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.sources.files import VersionedJsonStore, list_names
from railcast.sources.schemas import Schema, check_schema, to_ddl
from railcast.sources.tables import empty_table, restore_partition_columns

_EMPTY_MANIFEST = {"pieces": {}, "sequences": {}, "replaced_by": {}}
# The directory name Spark uses for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A table with exactly-once partition appends and overwrites.

    Writes are idempotent: each is identified by its ``writer_id`` and that writer's increasing ``sequence`` number.
    In the manifest, a *piece* is the data directory that one commit added to one partition.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: Schema, partition_by: str
    ) -> None:
        self._spark = spark
        self._data = f"{folder}/data"
        self._schema = schema
        self._partition_by = partition_by
        self._commits = VersionedJsonStore(spark, f"{folder}/commits")
        self.version = self._commits.last_number()
        self._state = (
            self._commits.read(self.version) if self.version else _EMPTY_MANIFEST
        )

    def piece_counts(self) -> dict[str, int]:
        """Return the number of data directories in each non-empty partition."""
        return {
            partition: len(paths)
            for partition, paths in self._state["pieces"].items()
            if paths
        }

    def editions(self) -> dict[str, str]:
        """Map each overwritten partition, even if empty, to the writer ID or version tag of its last overwrite."""
        return dict(self._state["replaced_by"])

    def has_applied(self, writer_id: str, sequence: int = 0) -> bool:
        """Return whether the write identified by ``writer_id`` and ``sequence`` is already committed."""
        last_sequence = self._state["sequences"].get(writer_id)
        return last_sequence is not None and last_sequence >= sequence

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the committed rows of ``partitions`` (all partitions by default)."""
        partition_paths = self._state["pieces"]
        paths = [
            path
            for partition in (partition_paths if partitions is None else partitions)
            for path in partition_paths.get(partition, [])
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(to_ddl(self._schema)).option(
            "basePath", self._data
        )
        df = reader.parquet(*(f"{self._data}/{path}" for path in paths))
        return restore_partition_columns(df, [self._partition_by], self._schema)

    def write(
        self,
        df: DataFrame,
        writer_id: str,
        sequence: int = 0,
        replacing: Sequence[str] = (),
    ) -> None:
        """Append ``df``, overwriting the partitions listed in ``replacing`` in the same commit."""
        if not self.has_applied(writer_id, sequence):
            manifest_updates = {
                "sequences": {writer_id: sequence},
                "replaced_by": dict.fromkeys(replacing, writer_id),
            }
            self._commit(df, replacing, manifest_updates)

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[str], writer_id: str
    ) -> None:
        """Overwrite ``partitions`` with ``df``. This is a no-op if ``partitions`` is empty."""
        if partitions:
            self.write(df, writer_id, self.version, replacing=partitions)

    def add_partitions(
        self, df: DataFrame, partitions: Sequence[str], writer_id: str
    ) -> None:
        """Initialize ``partitions`` with their rows from ``df``, skipping any already initialized or overwritten."""
        new_partitions = [
            partition
            for partition in partitions
            if partition not in self._state["replaced_by"]
        ]
        self.replace_partitions(
            df.where(F.col(self._partition_by).isin(new_partitions)),
            new_partitions,
            writer_id,
        )

    def refresh(
        self,
        version_tags: Mapping[str, str],
        build_partitions: Callable[[list[str]], DataFrame],
    ) -> None:
        """Overwrite partitions that don't match ``version_tags``, calling ``build_partitions`` only for those."""
        if stale := sorted(
            partition
            for partition, tag in version_tags.items()
            if self.editions().get(partition) != tag
        ):
            self._commit(
                build_partitions(stale), stale, {"replaced_by": dict(version_tags)}
            )

    def _commit(
        self, df: DataFrame, replacing: Sequence[str], manifest_updates: dict[str, dict]
    ) -> None:
        check_schema(df, self._schema, self._data)
        attempt = f"attempt=write-{uuid4().hex}"
        df.selectExpr(*self._schema).write.parquet(
            f"{self._data}/{attempt}", partitionBy=self._partition_by
        )

        partition_paths = {
            partition: list(paths)
            for partition, paths in self._state["pieces"].items()
            if partition not in replacing
        }
        for name in list_names(self._spark, f"{self._data}/{attempt}"):
            column, _, escaped = name.partition("=")
            if column == self._partition_by:
                partition_paths.setdefault(
                    "" if escaped == _HIVE_DEFAULT_PARTITION else unquote(escaped), []
                ).append(f"{attempt}/{name}")

        manifest = {
            section: entries | manifest_updates.get(section, {})
            for section, entries in self._state.items()
        } | {"pieces": partition_paths}
        self._commits.write(self.version + 1, manifest)
        self.version, self._state = self.version + 1, manifest
