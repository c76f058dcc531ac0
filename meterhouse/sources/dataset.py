"""Versioned Parquet datasets with atomic commits.

Spark's overwrite mode deletes existing files first, and its append mode leaves partial output when
a job fails. To avoid both, each write goes to a new ``commit=<n>`` folder and becomes visible only
once a manifest references it. The manifest also stores job metadata (``notes``), such as the files
loaded so far, so data and metadata are committed atomically. This makes every job safe to restart.

Each dataset supports one writer at a time. This module never deletes files; see ``unused_commits``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterhouse.errors import MissingInputError
from meterhouse.session import PARTITIONED_WRITE_SETTINGS, default_settings
from meterhouse.sources.filesystem import Folder, escape_glob

Notes = Mapping[str, Any]
Partition = Mapping[str, str]

_FORMAT_OPTIONS = {"parquet": {}, "csv": {"header": "true"}}


@dataclass(frozen=True)
class Manifest:
    """A published snapshot: its data folders, schema and writer metadata."""

    version: int = 0
    folders: Sequence[str] = ()
    schema: Mapping[str, Any] | None = None
    notes: Notes = field(default_factory=dict)


class VersionedFolder:
    """A folder of numbered commits whose latest manifest lists the active ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    @property
    def name(self) -> str:
        return self.folder.path.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        """Return whether any version has been published, even an empty one."""
        return bool(self.folder.find("_manifests/*.json"))

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty one at version 0 if none has been published."""
        manifest_files = self.folder.find("_manifests/*.json")
        return (
            Manifest(**json.loads(self.folder.read_text(manifest_files[-1])))
            if manifest_files
            else Manifest()
        )

    def notes(self) -> Notes:
        return self.manifest().notes

    def next_commit(self) -> str:
        """Return the next commit folder name, unused by any complete or incomplete write."""
        commit_ids = (
            int(name.removeprefix("commit=")) for name in self.folder.find("commit=*")
        )
        return f"commit={max(commit_ids, default=0) + 1}"

    def publish(self, manifest: Manifest) -> None:
        """Publish ``manifest`` as the current snapshot. Fails if its version already exists."""
        name = f"_manifests/{manifest.version:010d}.json"
        self.folder.create_text(name, json.dumps(asdict(manifest), indent=1))

    def unused_commits(self) -> list[str]:
        """List paths of replaced, dropped and abandoned writes for a retention policy to expire."""
        active_folders = set(self.manifest().folders)
        partition_depths = {
            folder.split("/")[0]: folder.count("/") for folder in active_folders
        }
        all_folders = (
            name
            for commit in self.folder.find("commit=*")
            for name in self.folder.find(
                commit + "/*=*" * partition_depths.get(commit, 0)
            )
        )
        return [
            self.folder / name for name in all_folders if name not in active_folders
        ]


class Dataset(VersionedFolder):
    """A path-based table that supports atomic overwrites and appends."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        super().__init__(spark, path)
        self.file_format = file_format

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        manifest = self.manifest()
        if not manifest.version:
            raise MissingInputError(f"dataset {self.folder.path} is absent")
        return self.read_folders(manifest.folders, StructType.fromJson(manifest.schema))

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        df = self.spark.read.load(
            [escape_glob(self.folder / name) for name in folders],
            self.file_format,
            schema,
            basePath=self.folder.path,
            **_FORMAT_OPTIONS[self.file_format],
        )
        return df.select(*schema.names)

    def draft(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Draft:
        """Stage ``df`` without publishing it, so that it can be validated first."""
        base_manifest = self.manifest()
        commit = self.next_commit()
        writer = df.write.options(**_FORMAT_OPTIONS[self.file_format]).partitionBy(
            *partition_by
        )
        with default_settings(
            self.spark, PARTITIONED_WRITE_SETTINGS if partition_by else {}
        ):
            writer.save(self.folder / commit, self.file_format)
        partition_glob = "/".join([commit, *(f"{column}=*" for column in partition_by)])
        return Draft(self, base_manifest, self.folder.find(partition_glob), df.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Create or replace the dataset, and read it back."""
        draft = self.draft(df)
        draft.replace()
        return draft.read()

    def drop_partitions(
        self, should_drop: Callable[[Partition], bool], notes: Notes | None = None
    ) -> None:
        """Drop matching partitions and merge ``notes`` into the metadata. No-op if none match."""
        current = self.manifest()
        retained_folders = [
            folder
            for folder in current.folders
            if not should_drop(partition_of(folder))
        ]
        if len(retained_folders) < len(current.folders):
            notes = {**current.notes, **(notes or {})}
            self.publish(
                Manifest(current.version + 1, retained_folders, current.schema, notes)
            )

    def register(self) -> DataFrame:
        """Read the dataset and register it as a temporary view under its name."""
        df = self.read()
        df.createOrReplaceTempView(self.name)
        return df

    def partition_values(self, column: str) -> list[str]:
        """Return a partition column's distinct values from the manifest, without scanning data."""
        return _partition_values(self.manifest().folders, column)


@dataclass(frozen=True)
class Draft:
    """A staged write, not yet visible to readers. Publishing fails on a write conflict."""

    dataset: Dataset
    base: Manifest
    folders: Sequence[str]
    schema: StructType
    notes: Notes = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self.dataset.read_folders(self.folders, self.schema)

    def partition_values(self, column: str) -> list[str]:
        return _partition_values(self.folders, column)

    def noting(self, notes: Notes) -> Draft:
        """Return a copy of the draft with ``notes`` as the metadata to publish with its rows."""
        return Draft(self.dataset, self.base, self.folders, self.schema, notes)

    def replace(self) -> None:
        """Publish the draft, overwriting all existing rows and metadata."""
        self._publish([], {})

    def append(self) -> None:
        """Publish the draft, appending its rows and merging its metadata."""
        self._publish(self.base.folders, self.base.notes)

    def replace_partitions(self) -> None:
        """Publish like :meth:`append`, but overwrite the partitions present in the draft."""
        draft_partitions = {_partition_path(folder) for folder in self.folders}
        retained_folders = [
            folder
            for folder in self.base.folders
            if _partition_path(folder) not in draft_partitions
        ]
        self._publish(retained_folders, self.base.notes)

    def _publish(self, retained_folders: Sequence[str], retained_notes: Notes) -> None:
        self.dataset.publish(
            Manifest(
                version=self.base.version + 1,
                folders=[*retained_folders, *self.folders],
                schema=self.schema.jsonValue(),
                notes={**retained_notes, **self.notes},
            )
        )


def require_existing(*datasets: VersionedFolder, advice: str) -> None:
    """Raise ``MissingInputError`` if any of ``datasets`` is missing, listing all missing paths."""
    missing_paths = [
        dataset.folder.path for dataset in datasets if not dataset.exists()
    ]
    if missing_paths:
        raise MissingInputError(f"absent: {', '.join(missing_paths)}; {advice}")


def partition_of(folder: str) -> Partition:
    """Parse a Hive-style partition path into a mapping of column names to values."""
    return dict(segment.split("=", 1) for segment in folder.split("/"))


def _partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def _partition_values(folders: Sequence[str], column: str) -> list[str]:
    return sorted(
        {
            partition[column]
            for partition in map(partition_of, folders)
            if column in partition
        }
    )
