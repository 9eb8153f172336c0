"""Atomic publishing of multiple Parquet tables.

A job writes to new folders and commits by adding a small manifest that lists them. Readers use the latest manifest,
so they never see output from a job that failed, was rejected or was interrupted::

    target/_published/0000000007.json
    target/0000000007-3f9c1a2b/fact_sales/...

Small changes to a large table are written as a *patch*: a folder of upserts and deletes that is merged on read.

Nothing under the target is ever overwritten or deleted; ``Store.unused_folders`` lists what can be cleaned up.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import groupby
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallystar.operators.frames import latest_per_key, create_local_df, union_all
from tallystar.runtime import run_concurrently, new_scratch_path
from tallystar.schema import Table
from tallystar.sources.files import Files

# ``Draft.tidy`` compacts a table once appends or patches have accumulated more folders than this.
MAX_FOLDERS = 32

_MANIFESTS = "_published"
_PATCH_VERSION = "_version"
_IS_REMOVED = "_is_removed"

log = logging.getLogger(__name__)


class NotPublishedError(LookupError):
    """The requested table has not been published."""


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's schema and data folders, relative to the target. A partitioned table lists each partition folder."""

    schema: dict
    folders: list[str]
    partition_by: str | None = None
    patch_key: str | None = None
    patches: list[str] = field(default_factory=list)


@dataclass
class Snapshot:
    """A point-in-time view of a store, unaffected by versions published later."""

    store: Store
    version: int = 0
    tables: dict[str, _ManifestEntry] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        entry = self._entry(name)
        base_df = self._open(entry)
        if not entry.patches:
            return base_df
        patch_df = self._newest_patches(entry)
        unchanged_df = base_df.join(
            patch_df.select(entry.patch_key), entry.patch_key, "left_anti"
        )
        return unchanged_df.select(base_df.columns).union(
            patch_df.where(~col(_IS_REMOVED)).select(base_df.columns)
        )

    def is_patched(self, name: str) -> bool:
        return bool(self._entry(name).patches)

    def folders(self, name: str) -> list[str]:
        """Return the folder URIs of an unpatched table, for readers that bypass ``read``."""
        if self.is_patched(name):
            raise ValueError(
                f"{name} has patches, so its folders alone do not show its rows"
            )
        root = Files(self.store.spark, self.store.root).uri
        return [f"{root}/{folder}" for folder in self._entry(name).folders]

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def _entry(self, name: str) -> _ManifestEntry:
        if name not in self.tables:
            raise NotPublishedError(f"{self.store.root} has no published table {name}")
        return self.tables[name]

    def _newest_patches(self, entry: _ManifestEntry) -> DataFrame:
        schema = (
            StructType.fromJson(entry.schema)
            .add(_PATCH_VERSION, "integer")
            .add(_IS_REMOVED, "boolean")
        )
        patch_df = self._open(_ManifestEntry(schema.jsonValue(), entry.patches))
        return (
            latest_per_key(patch_df, entry.patch_key, [_PATCH_VERSION])
            if len(entry.patches) > 1
            else patch_df
        )

    def _open(self, entry: _ManifestEntry) -> DataFrame:
        spark = self.store.spark
        schema = StructType.fromJson(entry.schema)
        folders = sorted(f"{self.store.root}/{folder}" for folder in entry.folders)
        if not folders:
            return create_local_df(spark, [], schema)
        if entry.partition_by is None:
            return spark.read.schema(schema).parquet(*folders)
        return union_all(
            spark.read.schema(schema).option("basePath", base_path).parquet(*partitions)
            for base_path, partitions in groupby(folders, dirname)
        )


@dataclass
class Draft(Snapshot):
    """The next, uncommitted version of a store. Until ``publish``, only its writer can read and validate it.

    Each table is written at most once per draft. Different tables may be written from different threads.
    """

    token: str = field(default_factory=lambda: uuid4().hex[:8])

    def path(self, name: str) -> str:
        """Return this version's path for a table or another artifact, such as a model."""
        return f"{self.store.root}/{self.version:010d}-{self.token}/{name}"

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema, replacing any existing one."""
        self.tables[table.name] = _ManifestEntry(table.schema.jsonValue(), [])

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Create or replace a table with the contents of ``df``."""
        self.tables[name] = _ManifestEntry(
            df.schema.jsonValue(), self._save(name, df, partition_by), partition_by
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, casting them to its stored schema."""
        entry = self._entry(name)
        if entry.patches:
            # Upsert instead: a tombstone in an earlier patch would hide an appended row with the same key.
            self.patch(name, entry.patch_key, df)
        else:
            self._extend(
                name, self._save(name, self._as_stored(name, df), entry.partition_by)
            )

    def append_routed(
        self, df: DataFrame, destination: Column, names: Sequence[str]
    ) -> DataFrame:
        """Append each row to the table named by ``destination`` in a single pass, and return the written rows.

        Each table exposes only the columns in its own schema.
        """
        folders = self._save(
            "-".join(names), df.withColumn("table", destination), "table"
        )
        for name in names:
            self._extend(
                name,
                [folder for folder in folders if basename(folder) == f"table={name}"],
            )
        return self._open(_ManifestEntry(df.schema.jsonValue(), folders))

    def patch(
        self, name: str, key: str, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by ``key`` and delete the keys in ``removed``, without rewriting existing files.

        Keys must be unique across both inputs. Rewriting the table from ``read`` merges its patches into the base data.
        """
        entry = self._entry(name)
        changes = self._as_stored(name, rows).withColumn(_IS_REMOVED, lit(False))
        if removed is not None:
            changes = union_all(
                [changes, removed.select(key, lit(True).alias(_IS_REMOVED))],
                fill_missing=True,
            )
        folders = self._save(
            name, changes.withColumn(_PATCH_VERSION, lit(self.version)), None
        )
        self.tables[name] = replace(
            entry, patch_key=key, patches=entry.patches + folders
        )

    def tidy(self) -> None:
        """Compact each table that has too many folders by merging its patches or the smaller half of its folders."""
        for name, entry in self.tables.items():
            if len(entry.patches) > MAX_FOLDERS:
                patches = self._save(
                    f"{name}-merged", self._newest_patches(entry), None
                )
                self.tables[name] = replace(entry, patches=patches)
            elif len(entry.folders) > MAX_FOLDERS and entry.partition_by is None:
                sizes = {
                    path: Files(self.store.spark, f"{self.store.root}/{path}").size()
                    for path in entry.folders
                }
                largest_first = sorted(sizes, key=sizes.get, reverse=True)
                cutoff = MAX_FOLDERS // 2
                merged = self._save(
                    f"{name}-merged",
                    self._open(replace(entry, folders=largest_first[cutoff:])),
                    None,
                )
                self.tables[name] = replace(
                    entry, folders=largest_first[:cutoff] + merged
                )

    def publish(self, **notes) -> Snapshot:
        """Commit the draft. Raises ``FileExistsError`` if another writer has published since it was created."""
        notes = self.notes | notes
        manifest = {
            "tables": {name: asdict(entry) for name, entry in self.tables.items()},
            "notes": notes,
        }
        self.store.manifests.create_text(
            f"{self.version:010d}.json", json.dumps(manifest)
        )
        log.info(
            "Published version %d of %s: %s",
            self.version,
            self.store.root,
            ", ".join(sorted(self.tables)),
        )
        return Snapshot(self.store, self.version, dict(self.tables), notes)

    def _save(self, name: str, df: DataFrame, partition_by: str | None) -> list[str]:
        path = self.path(name)
        folder = path.removeprefix(f"{self.store.root}/")
        df.write.parquet(path, partitionBy=partition_by)
        if partition_by is None:
            return [folder]
        return [
            f"{folder}/{partition}"
            for partition in Files(self.store.spark, path).names(f"{partition_by}=*")
        ]

    def _extend(self, name: str, folders: list[str]) -> None:
        entry = self._entry(name)
        self.tables[name] = replace(entry, folders=entry.folders + folders)

    def _as_stored(self, name: str, df: DataFrame) -> DataFrame:
        schema = StructType.fromJson(self._entry(name).schema).toNullable()
        return df.select(schema.names).to(schema)


class Store:
    """A target folder of tables that are versioned and committed together. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.manifests = Files(spark, f"{self.root}/{_MANIFESTS}")
        self._known_version = 0

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in shared scratch space."""
        return cls(spark, new_scratch_path(spark, label))

    def child(self, name: str) -> Store:
        """Return an independent store rooted at a subfolder."""
        return Store(self.spark, f"{self.root}/{name}")

    def current(self) -> Snapshot:
        """Return the latest snapshot, or an empty one at version 0 if nothing has been published.

        The manifest folder is listed only until a version is cached. Later calls just probe for subsequent versions.
        """
        version = self._known_version or int(
            (self.manifests.last_name("[0-9]*.json") or "0").removesuffix(".json")
        )
        while self.manifests.has(f"{version + 1:010d}.json"):
            version += 1
        self._known_version = version
        return self.at(version) if version else Snapshot(self)

    def at(self, version: int) -> Snapshot:
        """Return the snapshot at ``version``. It stays readable until its folders are cleaned up."""
        manifest = json.loads(self.manifests.read_text(f"{version:010d}.json"))
        tables = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot. For consistent reads across tables, use ``current`` instead."""
        return self.current().read(name)

    def rebuild(self) -> Draft:
        """Start a draft with no tables."""
        return Draft(self, self.current().version + 1)

    def revise(self) -> Draft:
        """Start a draft that inherits the tables and notes of the latest snapshot."""
        current = self.current()
        return Draft(self, current.version + 1, current.tables, current.notes)

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Replace the store's entire contents with the given tables, writing them concurrently."""
        draft = self.rebuild()
        run_concurrently(
            self.spark, [partial(draft.write, name, df) for name, df in tables.items()]
        )
        return draft.publish()

    def unused_folders(self) -> list[str]:
        """List folders from superseded versions and abandoned drafts that the latest snapshot does not reference."""
        current = self.current()
        used = {
            path.split("/")[0]
            for entry in current.tables.values()
            for path in entry.folders + entry.patches
        }
        existing = Files(self.spark, self.root).names("[0-9]" * 10 + "-*")
        return [
            f"{self.root}/{name}"
            for name in existing
            if name not in used and int(name[:10]) <= current.version
        ]
