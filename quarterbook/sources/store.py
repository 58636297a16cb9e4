"""Versioned output tables that follow the write-audit-publish pattern.

Spark writes each table to a new folder that is not yet visible to readers. A small numbered release
file then lists the current folders. As a result, all of a job's tables are updated atomically, an
interrupted job leaves the last release intact, and a job can read the table that it is replacing.
Nothing is ever deleted; :meth:`Store.superseded` lists the folders that can be expired.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct, to_json

from quarterbook.errors import MissingInputError, QuarterbookError
from quarterbook.filesystem import Folder
from quarterbook.frames import run_concurrently
from quarterbook.scratch import new_scratch_path

log = logging.getLogger(__name__)

# For rows that contain entire files. By default Parquet buffers at least 100 rows before checking the page size.
WHOLE_FILE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

MAX_FOLDERS = 32

_RELEASES_DIR = "_releases"
_WRITE_ID_COLUMN = "write_id"


@dataclass(frozen=True, eq=False)
class Table:
    """Storage definition of an output table. ``columns`` maps names to Spark types; ``header`` renames them on disk.

    If ``latest_by`` is set, appends act as upserts on those key columns.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    latest_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    header: tuple[str, ...] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a DDL string, using the on-disk column names."""
        names = self.header or self.columns
        return ", ".join(
            f"`{name}` {data_type}"
            for name, data_type in zip(names, self.columns.values(), strict=True)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
        )


@dataclass
class Release:
    """A consistent snapshot of a store's tables.

    ``marks`` holds the high-water mark of each input, so that replayed batches can be detected.
    ``counts`` holds the run metrics reported by the job that published the release.
    """

    root: Folder
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    counts: dict[str, float] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return table.name in self.folders

    def locations(self, table: Table) -> list[str]:
        """Return the paths of the table's data folders. Raise ``MissingInputError`` if it was never written."""
        if not self.has(table):
            raise MissingInputError(f"{self.root.path} holds no {table.name}")
        return [f"{self.root.path}/{folder}" for folder in self.folders[table.name]]

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. The result is empty if the table was never written."""
        return self._read(table, self.folders.get(table.name, []))

    def read_partitions_of(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the table partitions that appear in ``df``. Collects one row per partition to the driver."""
        stored_df = self.read(table)
        if not table.partition_by or not self.folders.get(table.name):
            return stored_df
        return stored_df.filter(build_partition_filter(table, df))

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        spark = self.root.spark
        paths = [f"{self.root.path}/{folder}" for folder in folders]
        if not paths:
            return table.conform(
                spark.range(1)
                .limit(0)
                .selectExpr(*(f"NULL AS `{name}`" for name in table.columns))
            )
        reader = (
            spark.read.format(table.file_format)
            .schema(table.schema)
            .options(**table.read_options)
        )
        if table.partition_by:
            return reader.load(paths, basePath=f"{self.root.path}/{table.name}").select(
                *table.columns
            )
        if table.latest_by and len(paths) > 1:
            # Write IDs start with the release number, so the maximum file path identifies the latest version.
            value_struct = struct(
                *(name for name in table.columns if name not in table.latest_by)
            )
            versions_by_key = reader.load(paths).groupBy(*table.latest_by)
            latest_df = versions_by_key.agg(
                max_by(value_struct, "_metadata.file_path").alias("row")
            )
            return latest_df.select(*table.latest_by, "row.*").select(*table.columns)
        return reader.load(paths).toDF(*table.columns)


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until it is published."""

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.folders[table.name] = self._write(table, df)

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several independent tables, running their Spark jobs concurrently."""
        run_concurrently(
            self.root.spark,
            *(partial(self.replace, table, df) for table, df in dfs_by_table.items()),
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table.

        When an unpartitioned table exceeds ``MAX_FOLDERS``, its newest folders are compacted, stopping at the first
        older folder that is larger than their combined size. This bounds the folder count for long-running streams
        and limits write amplification: a row is rewritten only about as often as its folder doubles in size.
        """
        folders = self.folders.get(table.name, []) + self._write(table, df)
        if len(folders) > MAX_FOLDERS and not table.partition_by:
            sizes = [self.root.size(folder) for folder in folders]
            merge_start = len(folders) - 2
            while merge_start and sizes[merge_start - 1] <= sum(sizes[merge_start:]):
                merge_start -= 1
            folders[merge_start:] = self._write(
                table, self._read(table, folders[merge_start:]).hint("rebalance")
            )
        self.folders[table.name] = folders

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions that appear in ``df``, leaving the files of other partitions untouched."""
        current_folders = self.folders.get(table.name, [])
        new_folders = self._write(table, df)
        replaced_partitions = {_parse_partition(folder) for folder in new_folders}
        self.folders[table.name] = [
            folder
            for folder in current_folders
            if _parse_partition(folder) not in replaced_partitions
        ] + new_folders

    def report(self, **counts: float) -> None:
        """Log metrics for this run and record them in the release."""
        log.info(
            "%s: %s",
            self.root.path,
            ", ".join(f"{name}={count}" for name, count in counts.items()),
        )
        self.counts.update(counts)

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        folder = (
            f"{table.name}/{_WRITE_ID_COLUMN}={self.number:06d}_{uuid.uuid4().hex[:12]}"
        )
        df = table.conform(df)
        if table.partition_by and table.sort_by:
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            df = df.hint("rebalance", *table.partition_by)
        if table.sort_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        writer = df.toDF(*(table.header or table.columns)).write.format(
            table.file_format
        )
        writer.options(**table.write_options).partitionBy(*table.partition_by).save(
            f"{self.root.path}/{folder}"
        )
        if not table.partition_by:
            return [folder]
        return self.root.glob(
            "/".join([folder, *(f"{name}=*" for name in table.partition_by)])
        )


class Store:
    """A folder of published tables on any file system that Spark can write to. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Open the store at ``path``, or a new store in the session's shared scratch folder."""
        self.spark = spark
        self.root = Folder(spark, path or new_scratch_path(spark, "store"))
        self._last_seen = 0

    def current(self) -> Release:
        """Return the latest release, a snapshot that stays readable and unchanged after later publishes."""
        if not self.root.exists(_release_file_path(self._last_seen)):
            self._last_seen = int(
                (self.root.last_name(f"{_RELEASES_DIR}/*.json") or "0").removesuffix(
                    ".json"
                )
            )
        # Probe forward from the last seen release, so a long-running stream does not list all releases on each call.
        while self.root.exists(_release_file_path(self._last_seen + 1)):
            self._last_seen += 1
        if not self._last_seen:
            return Release(self.root)
        return Release(
            self.root,
            self._last_seen,
            **json.loads(self.root.read_text(_release_file_path(self._last_seen))),
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest release."""
        return self.current().read(table)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Stage writes in a draft, and publish them atomically if the block exits without an error."""
        base_release = self.current()
        draft = Draft(
            self.root,
            base_release.number + 1,
            dict(base_release.folders),
            dict(base_release.marks),
        )
        yield draft
        if (draft.folders, draft.marks) == (base_release.folders, base_release.marks):
            return
        manifest = {
            "folders": draft.folders,
            "marks": draft.marks,
            "counts": draft.counts,
        }
        if not self.root.create_text(
            _release_file_path(draft.number), json.dumps(manifest, indent=1)
        ):
            raise QuarterbookError(
                f"another job published to {self.root.path} meanwhile; run this one again"
            )

    def compact(self, table: Table) -> None:
        """Rewrite a table to merge the small files left by repeated appends."""
        with self.publish() as draft:
            draft.replace(table, draft.read(table).hint("rebalance"))

    def superseded(self) -> list[str]:
        """List folders from earlier releases and interrupted jobs that the latest release does not reference."""
        active_folders = {
            "/".join(folder.split("/")[:2])
            for folders in self.current().folders.values()
            for folder in folders
        }
        return [
            f"{self.root.path}/{folder}"
            for folder in self.root.glob(f"*/{_WRITE_ID_COLUMN}=*")
            if folder not in active_folders
        ]


def build_partition_filter(table: Table, df: DataFrame) -> Column:
    """Build a partition-pruning predicate that matches the table partitions that appear in ``df``."""
    partition_key = to_json(struct(*table.partition_by))
    partition_rows = (
        df.select(*table.partition_by).distinct().select(partition_key).collect()
    )
    return partition_key.isin([key for (key,) in partition_rows])


def _release_file_path(release_number: int) -> str:
    return f"{_RELEASES_DIR}/{release_number:08d}.json"


def _parse_partition(folder: str) -> tuple[str, ...]:
    return tuple(folder.split("/")[2:])
