"""Incrementally updated Parquet tables that stay readable if a run fails mid-write.

Every write goes to a new numbered folder and becomes visible only once its small commit file exists. An interrupted
write leaves an uncommitted folder: readers never see it, and the next write reuses its number and overwrites it.
A single writer at a time is assumed.
"""

import json
from bisect import bisect
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod
from pyspark.sql.types import StructType

from civicframe.sources.filesystem import Folder
from civicframe.sources.formats import MAX_OPEN_FILES, replace_parquet
from civicframe.workspace import temporary_copy

_MAX_PARTITIONS = 10_000
LOADS_PER_MERGE = 8


class _CommittedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = Folder(spark, f"{self.path}/commits")

    def n_commits(self) -> int:
        """Return the number of commits, which is also the latest commit number."""
        # Commits are numbered without gaps, so an exponential search finds the latest in a few existence checks.
        upper_bound = next(
            2**exponent
            for exponent in count()
            if not self._commits.has(str(2**exponent))
        )
        return (
            bisect(
                range(upper_bound),
                False,
                upper_bound // 2 + 1,
                key=lambda commit_id: not self._commits.has(str(commit_id)),
            )
            - 1
        )

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)


class VersionedTable(_CommittedTable):
    """A copy-on-write table that supports merges. A merge rewrites only the affected partitions.

    ``partition`` is an integer expression over the merge key columns, such as a year. For a table with more than a
    few dozen partitions, set ``gather`` to rebalance rows by partition before writing and avoid many small files.
    A merge that affects fewer partitions skips that shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column,
        gather: bool = False,
    ):
        super().__init__(spark, path)
        self._gather = gather
        self.schema = StructType.fromDDL(schema)
        self._partition = (
            pmod(coalesce(partition, lit(0)), lit(_MAX_PARTITIONS))
            .cast("int")
            .alias("part")
        )

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, which is empty before the first commit."""
        return self._read_partitions(self._holders(self.n_commits()))

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._commit(self.n_commits() + 1, df, untouched={}, gather=self._gather)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions affected by ``updates_df`` with ``merge_fn(their existing rows, updates_df)``."""
        latest_version = self.n_commits()
        manifest = self._holders(latest_version)
        with temporary_copy(updates_df) as staged_df:
            # Collects at most _MAX_PARTITIONS rows.
            affected_partitions = [
                f"part={row.part}"
                for row in staged_df.select(self._partition).distinct().collect()
            ]
            if affected_partitions:
                existing_df = self._read_partitions(
                    {
                        name: manifest.pop(name)
                        for name in affected_partitions
                        if name in manifest
                    }
                )
                should_rebalance = (
                    self._gather and len(affected_partitions) >= MAX_OPEN_FILES
                )
                self._commit(
                    latest_version + 1,
                    merge_fn(existing_df, staged_df),
                    untouched=manifest,
                    gather=should_rebalance,
                )

    def upsert(self, df: DataFrame, key_cols: list[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows that match on ``key_cols``."""
        self.merge(
            df,
            lambda existing_df, updates_df: existing_df.join(
                updates_df, key_cols, "left_anti"
            ).unionByName(updates_df),
        )

    def superseded_folders(self) -> list[str]:
        """List the partition folders that later merges have replaced, for a retention job to remove."""
        latest_version = self.n_commits()
        current_manifest = self._holders(latest_version)
        return [
            f"{self.path}/version={version}/{name}"
            for version in range(1, latest_version)
            for name, partition_version in sorted(self._holders(version).items())
            if partition_version == version != current_manifest.get(name)
        ]

    def _commit(
        self, version: int, df: DataFrame, untouched: dict[str, int], gather: bool
    ) -> None:
        version_path = f"{self.path}/version={version}"
        output_df = _conform_to_schema(df, self.schema).select("*", self._partition)
        replace_parquet(
            output_df.hint("rebalance", "part") if gather else output_df,
            version_path,
            ["part"],
        )
        written_partitions = {
            name: version
            for name in Folder(self.spark, version_path).names()
            if name.startswith("part=")
        }
        self._commits.publish_text(
            str(version), json.dumps(untouched | written_partitions)
        )

    def _holders(self, version: int) -> dict[str, int]:
        """Read the manifest of ``version``, which maps each partition to the version whose folder contains it."""
        return json.loads(self._commits.read_text(str(version))) if version else {}

    def _read_partitions(self, manifest: dict[str, int]) -> DataFrame:
        return self._read(
            [
                f"{self.path}/version={version}/{name}"
                for name, version in manifest.items()
            ],
            self.schema,
        )


class LedgeredTable(_CommittedTable):
    """An append-only table in which each load is committed atomically with the ledger entries that describe it."""

    def __init__(self, spark: SparkSession, path: str, schema: str, ledger_schema: str):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.ledger_schema = StructType.fromDDL(ledger_schema)

    def read(self) -> DataFrame:
        """Read the rows of all committed loads."""
        return self._read(self._folders("rows"), self.schema)

    def ledger(self) -> DataFrame:
        """Read the ledger entries of all committed loads."""
        return self._read(self._folders("ledger"), self.ledger_schema)

    def append(
        self, df: DataFrame, ledger_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append ``df`` along with the ledger entries that ``ledger_fn`` derives from the written data."""
        load_id = self.n_commits() + 1
        written_df = replace_parquet(
            _conform_to_schema(df, self.schema), f"{self.path}/rows/load={load_id}"
        )
        replace_parquet(
            _conform_to_schema(ledger_fn(written_df), self.ledger_schema),
            f"{self.path}/ledger/load={load_id}",
        )
        self._commits.publish_text(str(load_id), "")

    def _folders(self, subfolder: str) -> list[str]:
        return [
            f"{self.path}/{subfolder}/load={load_id}"
            for load_id in range(1, self.n_commits() + 1)
        ]


class LogPart(NamedTuple):
    """One table of a :class:`CompactedLog`. ``reduce`` compacts any subset of entries into fewer, equivalent ones."""

    schema: str
    reduce: Callable[[DataFrame], DataFrame]
    sorted_by: str


class CompactedLog(_CommittedTable):
    """Merge-on-read tables that are committed together. A load only appends its own entries; readers reduce them.

    Compaction is tiered: every eighth load also compacts the seven before it; every 64th, the seven compacted loads
    before it; and so on. The number of rewrites per entry and of folders per read is therefore only logarithmic.
    """

    def __init__(self, spark: SparkSession, path: str, **parts: LogPart):
        super().__init__(spark, path)
        self._parts = parts

    def read(self, name: str, condition: Column | None = None) -> DataFrame:
        """Read and reduce a part's entries. If given, ``condition`` is pushed down to the scan, before reducing."""
        entries_df = self._entries(name, _get_live_loads(self.n_commits()))
        return self._parts[name].reduce(
            entries_df if condition is None else entries_df.filter(condition)
        )

    def append(self, **entries_by_part: DataFrame) -> None:
        """Append entries to every part in a single commit."""
        load_id = self.n_commits() + 1
        loads_to_compact = sorted(
            set(_get_live_loads(load_id - 1)) - set(_get_live_loads(load_id))
        )
        for name, part in self._parts.items():
            df = _conform_to_schema(
                entries_by_part[name], StructType.fromDDL(part.schema)
            )
            if loads_to_compact:
                df = part.reduce(
                    df.union(self._entries(name, loads_to_compact))
                ).repartitionByRange(part.sorted_by)
            replace_parquet(
                df.sortWithinPartitions(part.sorted_by), self._folder(name, load_id)
            )
        self._commits.publish_text(str(load_id), "")

    def superseded_folders(self) -> list[str]:
        """List the folders that have been compacted into later loads, for a retention job to remove."""
        latest_load_id = self.n_commits()
        superseded_loads = sorted(
            set(range(1, latest_load_id)) - set(_get_live_loads(latest_load_id))
        )
        return [
            self._folder(name, load_id)
            for name in self._parts
            for load_id in superseded_loads
        ]

    def _entries(self, name: str, load_ids: list[int]) -> DataFrame:
        return self._read(
            [self._folder(name, load_id) for load_id in load_ids],
            StructType.fromDDL(self._parts[name].schema),
        )

    def _folder(self, name: str, load_id: int) -> str:
        return f"{self.path}/{name}/load={load_id}"


def _get_live_loads(load_id: int) -> list[int]:
    """Return the IDs of the loads that together contain all entries as of ``load_id``."""
    live_loads, span = [], 1
    while load_id:
        while load_id % (span * LOADS_PER_MERGE) == 0:
            span *= LOADS_PER_MERGE
        live_loads.append(load_id)
        load_id -= span
    return live_loads


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, in order. Unlike ``DataFrame.to``, a missing column is an error."""
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])
