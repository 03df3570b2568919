"""A versioned Parquet table that supports safe overwrites and upserts with concurrent readers.

Plain Parquet can neither update rows nor overwrite its own input files. Every write therefore goes
to a new numbered directory, which is committed once Spark writes its ``_SUCCESS`` marker:

* a *snapshot* holds the full table;
* a *patch* holds appended rows or, in a keyed table, all rows for the keys that it replaces;
* a *rollup* replaces the latest patches, starting from the version number in its name.

Interrupted writes are never visible. Nothing is deleted; `superseded` lists what can be cleaned up.
"""

import re
import uuid
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stemwood.operators.frames import join_on, union_all
from stemwood.operators.sieves import BloomFilter
from stemwood.session import get_broadcast_threshold
from stemwood.sources.files import glob, literal_path, size_in_bytes
from stemwood.sources.formats import write_parquet
from stemwood.sources.ownership import OwnFiles
from stemwood.workspace import releasing_intermediates

# Compact patches into a snapshot once they reach this fraction of its size, which keeps the total
# data rewritten proportional to the data written.
MIN_COMPACTION_RATIO = 0.5

# Keyed patches add a join to every read; unkeyed patches only add file listing overhead.
MIN_KEYED_PATCHES_TO_COMPACT = 3
MAX_PATCHES = 16

# The random suffix prevents a retry from colliding with the failed attempt.
_VERSION_FOLDER = re.compile(
    r".*/(?P<number>\d{8})-(?P<kind>patch|rollup\d{8}|snapshot)-\w{8}"
)


class Version(NamedTuple):
    """A committed write. Within a version number, each write sorts after any that it supersedes."""

    number: int
    kind: str
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``. If ``visible`` is set, only those version numbers are read."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    visible: Container[int] | None = None

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        markers = glob(self.spark, self.path, "*/_SUCCESS")
        matches = (
            _VERSION_FOLDER.fullmatch(path.removesuffix("/_SUCCESS"))
            for path in markers
        )
        return sorted(Version(int(m["number"]), m["kind"], m[0]) for m in matches if m)

    def current(self) -> tuple[list[str], list[str]]:
        """Return the directories of the latest snapshot, if any, and of the patches after it."""
        snapshot, patches = [], []
        for version in self.versions():
            if self.visible is not None and version.number not in self.visible:
                continue
            if version.kind == "snapshot":
                snapshot, patches = [version.path], []
            elif version.kind == "patch":
                patches.append(version)
            else:
                start = int(version.kind.removeprefix("rollup"))
                patches = [
                    *(patch for patch in patches if patch.number < start),
                    version,
                ]
        return snapshot, [patch.path for patch in patches]

    def superseded(self) -> list[str]:
        """Return the directories that can be deleted once no job is reading or writing the table."""
        snapshot, patches = self.current()
        version_dirs = filter(
            _VERSION_FOLDER.fullmatch, glob(self.spark, self.path, "*")
        )
        return sorted(set(version_dirs) - {*snapshot, *patches})

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame.

        If ``keys_df`` is given, the scan is filtered by a semi join on all of its columns.
        """
        snapshot, patches = self.current()
        if not (self.keys and patches):
            return _filter_by_keys(
                self._scan([*snapshot, *patches], self.schema), keys_df
            )
        patched_keys_df = self._scan(patches, self.schema).select(*self.keys).distinct()
        snapshot_df = _filter_by_keys(self._scan(snapshot, self.schema), keys_df)
        unchanged_df = join_on(
            snapshot_df, patched_keys_df, self.keys, "left_anti", nulls_match=True
        )
        changed_df = self._net_changes(patches, keys_df).filter("NOT _deleted")
        return unchanged_df.union(changed_df.select(*self.schema.names))

    def read_in_place(self) -> DataFrame:
        """Return the same rows as `read`, but for large tables shuffle only multi-version rows.

        Their keys are computed eagerly and stored as intermediates, which must outlive the result.
        """
        snapshot, patches = self.current()
        if not (self.keys and patches and self._is_large()):
            return self.read()
        changes = self._changes(patches)
        duplicate_filter = BloomFilter.of_repeated(changes, self.keys)
        latest_df = duplicate_filter.passed(changes).union(
            self._newest(duplicate_filter.caught(changes))
        )
        dfs = [latest_df.filter("NOT _deleted").select(*self.schema.names)]
        if snapshot:
            snapshot_df = self._scan(snapshot, self.schema)
            patch_filter = BloomFilter.of_shared(snapshot_df, changes, self.keys)
            patched_keys_df = patch_filter.caught(changes.select(*self.keys)).distinct()
            unchanged_df = join_on(
                patch_filter.caught(snapshot_df),
                patched_keys_df,
                self.keys,
                "anti",
                nulls_match=True,
            )
            dfs += [patch_filter.passed(snapshot_df), unchanged_df]
        return union_all(dfs)

    def as_sql(self, columns: Sequence[str]) -> str:
        """Build a view query equivalent to `read` for the given columns. Requires a snapshot."""
        (snapshot,), patches = self.current()
        columns_sql = ", ".join(columns)
        keys_sql = ", ".join(self.keys)
        if not patches:
            return f"SELECT {columns_sql} FROM {_parquet_table_identifier([snapshot])}"
        snapshot_sql = _parquet_table_identifier([snapshot])
        patches_sql = _parquet_table_identifier(patches)
        if self.keys:
            join_condition = " AND ".join(
                f"stored.{key} <=> patched.{key}" for key in self.keys
            )
            snapshot_sql += (
                f" stored LEFT ANTI JOIN {patches_sql} patched ON {join_condition}"
            )
            max_version_sql = f"max(_version) OVER (PARTITION BY {keys_sql}) AS _newest"
            patches_sql = f"(SELECT *, {max_version_sql} FROM {patches_sql}) WHERE _version = _newest"
            patches_sql += " AND NOT _deleted"
        return f"SELECT {columns_sql} FROM {snapshot_sql} UNION ALL SELECT {columns_sql} FROM {patches_sql}"

    def replace(
        self, rows: DataFrame, number: int, options: Mapping | None = None
    ) -> None:
        """Overwrite the table with ``rows``, passing any extra ``options`` to the Parquet writer."""
        self._write(rows.to(self.schema), number, "snapshot", options)

    def upsert(
        self, rows: DataFrame, number: int, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key and remove the keys in ``deleted``.

        Version numbers must increase. Repeating the last call is a no-op, so retries are safe.
        """
        latest_version = max(
            (version.number for version in self.versions()), default=-1
        )
        if number < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot take version {number}"
            )
        if number == latest_version:
            return
        patch_df = rows.to(self.schema).selectExpr("*", "false AS _deleted")
        if deleted is not None:
            tombstones_df = deleted.selectExpr(*self.keys, "true AS _deleted")
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(
            patch_df.selectExpr("*", f"{number}L AS _version"), number, "patch", None
        )

    def needs_folding(self) -> bool:
        """Return whether the patch count and size justify compaction into a snapshot."""
        snapshot, patches = self.current()
        if len(patches) < (MIN_KEYED_PATCHES_TO_COMPACT if self.keys else MAX_PATCHES):
            return False
        return sum(self._sizes(patches)) >= MIN_COMPACTION_RATIO * sum(
            self._sizes(snapshot)
        )

    def fold_if_needed(self) -> None:
        """Compact into a single snapshot if `needs_folding`; otherwise call `roll_up_if_needed`."""
        if not self.needs_folding():
            self.roll_up_if_needed()
            return
        with releasing_intermediates(self.spark):
            # Scanning a large table already coalesces its small files without a shuffle.
            compacted_df = (
                self.read_in_place()
                if self._is_large()
                else self.read().hint("rebalance")
            )
            self.replace(compacted_df, self.versions()[-1].number)

    def roll_up_if_needed(self) -> bool:
        """Merge the latest patches once there are `MAX_PATCHES`, and return whether a merge ran.

        Leading patches larger than all later ones combined are skipped to limit write amplification.
        """
        _, patches = self.current()
        if len(patches) < MAX_PATCHES:
            return False
        sizes = self._sizes(patches)
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
        )
        oldest, newest = (_VERSION_FOLDER.fullmatch(patches[i]) for i in (start, -1))
        # A rollup of an earlier rollup covers its full version range, so that one can be deleted.
        kind = (
            f"rollup{oldest['number']}" if oldest["kind"] == "patch" else oldest["kind"]
        )
        merged_df = self._net_changes(patches[start:]).hint("rebalance")
        self._write(merged_df, int(newest["number"]), kind, None)
        return True

    def _net_changes(
        self, patches: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows and tombstones in ``patches`` that no later patch supersedes."""
        return self._newest(self._changes(patches), keys_df)

    def _changes(self, patches: Sequence[str]) -> DataFrame:
        patch_schema = (
            StructType(list(self.schema))
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        return self._scan(patches, patch_schema)

    def _newest(
        self, changes: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not self.keys:
            return changes
        max_versions_df = changes.groupBy(*self.keys).agg(
            F.expr("max(_version) AS _version")
        )
        changes = _filter_by_keys(changes, keys_df)
        return join_on(
            changes,
            max_versions_df,
            [*self.keys, "_version"],
            "left_semi",
            nulls_match=True,
        )

    def _is_large(self) -> bool:
        snapshot, patches = self.current()
        return sum(self._sizes([*snapshot, *patches])) > get_broadcast_threshold(
            self.spark
        )

    def _sizes(self, paths: Sequence[str]) -> list[int]:
        return [size_in_bytes(self.spark, path) for path in paths]

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return self.spark.range(0).select().to(schema)
        return self.spark.read.schema(schema).parquet(*map(literal_path, paths))

    def _write(
        self, rows: DataFrame, number: int, kind: str, options: Mapping | None
    ) -> None:
        version_dir = f"{self.path}/{number:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        write_parquet(rows, version_dir, options=options)
        OwnFiles.note_written(version_dir)


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    return (
        rows
        if keys_df is None
        else join_on(rows, keys_df, keys_df.columns, "left_semi")
    )


def _parquet_table_identifier(paths: Sequence[str]) -> str:
    """Build the SQL table identifier for the Parquet files in a set of sibling directories."""
    names = ",".join(path.rpartition("/")[2] for path in paths)
    parent = literal_path(paths[0].rpartition("/")[0]).replace("`", "``")
    return f"parquet.`{parent}/{{{names}}}`"
