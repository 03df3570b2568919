"""The published catalog: a fact table, two dimensions and build metadata in one directory.

Every build or merge writes the data tables under a single new version number, then commits by
writing ``db_meta``. Readers only see versions committed to ``db_meta``, so they get a consistent
snapshot even if a run is interrupted. Concurrent writers are not supported.

A catalog tracks the SQL databases it is registered in and refreshes their views on every commit.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemwood.operators.frames import join_on
from stemwood.schemas import (
    APPLICATION_ID,
    CATALOG_TAXON,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    META_TABLE,
    ORIGIN,
    PLACE,
    ROW_COUNT_KEY,
    build_schema,
)
from stemwood.sources.files import glob, write_text
from stemwood.sources.versioned import Version, VersionedTable
from stemwood.workspace import run_concurrently

TABLE_COLUMNS = {FACT_TABLE: FACT_COLUMNS, **DIMENSIONS, META_TABLE: ["key", "value"]}
DATA_TABLES = (FACT_TABLE, *DIMENSIONS)

# ID of the correction that produced a fact row; null for rows from the last full build.
LAST_CHANGE_ID = "last_change_id"

_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": True,
    **{
        f"parquet.bloom.filter.enabled#{column}": True
        for column in (APPLICATION_ID, CATALOG_TAXON, "fuente_clave")
    },
}

# Up to this many IDs are looked up through the Bloom filters; larger sets use a semi join.
_MAX_IDS_TO_LOOK_UP = 1000


def build_metadata(
    facts: DataFrame,
    csv_path: str | None,
    built_at: datetime | None = None,
    n_unchanged: int = 0,
) -> DataFrame:
    """Build the ``db_meta`` rows: build timestamp (UTC), source path and row count.

    The row count is the number of ``facts`` plus the ``n_unchanged`` other rows in the catalog.
    """
    built_at_utc = (built_at or datetime.now(UTC)).astimezone(UTC)
    entries = {
        "built_at": F.lit(f"{built_at_utc:%Y-%m-%d %H:%M:%S}"),
        "csv_path": F.lit(csv_path),
        ROW_COUNT_KEY: F.expr(f"string(count(*) + {n_unchanged})"),
    }
    summary = facts.select(*entries.values()).toDF(*entries)
    return summary.unpivot([], list(entries), "key", "value")


def _with_origin(facts: DataFrame) -> DataFrame:
    return (
        facts
        if "origin" in facts.columns
        else facts.withColumn("origin", F.lit("catalog"))
    )


def _cluster_for_lookups(facts: DataFrame) -> DataFrame:
    """Range-partition by place and sort by assignment level to enable file and page skipping.

    Lookups by taxon and source use Bloom filters.
    """
    return facts.repartitionByRange(
        *PLACE, CATALOG_TAXON, APPLICATION_ID
    ).sortWithinPartitions("nivel_asignacion", *PLACE, CATALOG_TAXON)


@dataclass(frozen=True)
class Catalog:
    """A versioned catalog stored at ``location``."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        """Read a table as of the latest commit; empty if nothing has been committed."""
        return self._store(name, self._published()).read().select(*TABLE_COLUMNS[name])

    def facts(self) -> DataFrame:
        """Read the fact table, including the `LAST_CHANGE_ID` and origin columns."""
        return self._store(FACT_TABLE, self._published()).read()

    def metadata(self) -> dict[str, str]:
        """Return the three ``db_meta`` entries; empty until the first build completes."""
        return dict(self.table(META_TABLE).collect())

    def create(self) -> None:
        """Create the four tables, empty and with their declared schemas, if they do not exist."""
        if not self._published():
            version = self._next_number()
            stores = (self._store(name, ()) for name in DATA_TABLES)
            run_concurrently(
                self.spark, *(partial(s.replace, s.read(), version) for s in stores)
            )
            self._commit(version, self.table(META_TABLE))

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        csv_path: str,
        built_at: datetime | None = None,
    ) -> None:
        """Fully replace the fact table and both dimensions, then commit the metadata."""
        version = self._replace_data(tables)
        self._commit(
            version, build_metadata(self._pending_facts(version), csv_path, built_at)
        )

    def patch(
        self,
        upserts: Mapping[str, DataFrame],
        deleted_ids: DataFrame | None = None,
        built_at: datetime | None = None,
    ) -> None:
        """Upsert and delete facts by ID, add dimension rows, then commit the metadata.

        The row count is updated incrementally from the affected IDs, without a full recount.
        """
        version = self._next_number()
        facts = _with_origin(upserts[FACT_TABLE])
        affected_ids = facts.select(APPLICATION_ID)
        if deleted_ids is not None:
            affected_ids = affected_ids.union(deleted_ids.select(APPLICATION_ID))
        meta, n_replaced, *_ = run_concurrently(
            self.spark,
            self.metadata,
            partial(self._count_stored, affected_ids),
            partial(self._store(FACT_TABLE).upsert, facts, version, deleted_ids),
            *(
                partial(self._store(name).upsert, upserts[name], version)
                for name in upserts.keys() & DIMENSIONS
            ),
        )
        n_unchanged = int(meta.get(ROW_COUNT_KEY, 0)) - n_replaced
        self._commit(
            version, build_metadata(facts, meta.get("csv_path"), built_at, n_unchanged)
        )
        published = self._published()
        if self._store(FACT_TABLE, published).needs_folding():
            self.compact()
        elif any(
            [self._store(name, published).roll_up_if_needed() for name in DATA_TABLES]
        ):
            self.refresh_views()

    def compact(self) -> None:
        """Rewrite the tables with their patches merged in, leaving rows and metadata unchanged."""
        tables = {
            FACT_TABLE: self.facts(),
            **{name: self.table(name) for name in DIMENSIONS},
        }
        self._commit(self._replace_data(tables), self.table(META_TABLE))

    def register(self, database: str) -> None:
        """Register the four tables as views in ``database``, refreshed on every commit."""
        if not database.isidentifier():
            raise ValueError(f"{database!r} cannot be the name of a database")
        self.create()
        write_text(self.spark, f"{self.location}/databases/{database}/_REGISTERED", "")
        self.refresh_views()

    def refresh_views(self) -> None:
        """Point all registered views at the latest commit.

        ``db_meta`` is empty while the other views change, so a partial refresh is detectable.
        """
        for database_dir in glob(self.spark, f"{self.location}/databases", "*"):
            database, published = database_dir.rpartition("/")[2], self._published()
            create_sql = f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :folder"
            self.spark.sql(create_sql, {"folder": database_dir})
            views = [
                (n, self._store(n, published).as_sql(c))
                for n, c in TABLE_COLUMNS.items()
            ]
            for name, query in [
                (META_TABLE, f"{dict(views)[META_TABLE]} WHERE false"),
                *views,
            ]:
                self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS {query}")

    def exists(self) -> bool:
        """Return whether any table has been written, even by an interrupted build."""
        return bool(self._versions())

    def folders(self, table_names: Iterable[str] = tuple(TABLE_COLUMNS)) -> list[str]:
        """List the directories of the given tables (default: all) as of the latest commit."""
        stores = (self._store(name, self._published()) for name in table_names)
        return [path for store in stores for paths in store.current() for path in paths]

    def superseded(self) -> list[str]:
        """List the directories of superseded and incomplete builds, for retention cleanup."""
        stores = (self._store(name, self._published()) for name in DATA_TABLES)
        live_paths = set(self.folders())
        live_versions = {v.number for v in self._versions() if v.path in live_paths}
        meta_store = self._store(META_TABLE)
        live_commits = {
            v.path for v in meta_store.versions() if v.number in live_versions
        }
        stale_commits = (
            path for path in meta_store.superseded() if path not in live_commits
        )
        return [
            *stale_commits,
            *(path for store in stores for path in store.superseded()),
        ]

    def earlier_commits(self) -> list[str]:
        """List the paths of previous ``db_meta`` versions.

        Their rows are no longer read, but their marker files may still be needed.
        """
        return [version.path for version in self._store(META_TABLE).versions()[:-1]]

    def _store(
        self, name: str, visible_versions: Collection[int] | None = None
    ) -> VersionedTable:
        columns, keys = TABLE_COLUMNS[name], []
        if name == FACT_TABLE:
            columns = [*columns, LAST_CHANGE_ID, *ORIGIN]
            keys = [APPLICATION_ID]
        path = f"{self.location}/{name}"
        return VersionedTable(
            self.spark, path, build_schema(columns), keys, visible_versions
        )

    def _published(self) -> set[int]:
        return {version.number for version in self._store(META_TABLE).versions()}

    def _versions(self) -> list[Version]:
        return [
            version
            for name in TABLE_COLUMNS
            for version in self._store(name).versions()
        ]

    def _next_number(self) -> int:
        """Return the next unused version number.

        Reusing the number of an interrupted run would publish its uncommitted files.
        """
        return max((version.number for version in self._versions()), default=-1) + 1

    def _replace_data(self, tables: Mapping[str, DataFrame]) -> int:
        version = self._next_number()
        facts = _cluster_for_lookups(_with_origin(tables[FACT_TABLE]))
        run_concurrently(
            self.spark,
            partial(
                self._store(FACT_TABLE).replace, facts, version, _BLOOM_FILTER_OPTIONS
            ),
            *(
                partial(
                    self._store(name).replace, tables[name].orderBy(*columns), version
                )
                for name, columns in DIMENSIONS.items()
            ),
        )
        return version

    def _count_stored(self, ids: DataFrame) -> int:
        lookup_ids = [row[0] for row in ids.take(_MAX_IDS_TO_LOOK_UP + 1)]
        if len(lookup_ids) <= _MAX_IDS_TO_LOOK_UP:
            return self.facts().filter(F.col(APPLICATION_ID).isin(lookup_ids)).count()
        return join_on(self.facts(), ids, [APPLICATION_ID], "left_semi").count()

    def _pending_facts(self, version: int) -> DataFrame:
        return self._store(FACT_TABLE, self._published() | {version}).read()

    def _commit(self, version: int, metadata: DataFrame) -> None:
        self._store(META_TABLE).replace(metadata, version)
        self.refresh_views()


def create_catalog(
    spark: SparkSession, location: str, database: str | None = None
) -> Catalog:
    """Open or create a catalog, and register its tables in ``database`` if given."""
    catalog = Catalog(spark, location)
    catalog.create()
    if database is not None:
        catalog.register(database)
    return catalog


def open_catalog(spark: SparkSession, location: str) -> Catalog:
    """Open an existing catalog.

    Raises if none has been built, so a mistyped location is not treated as an empty catalog.
    """
    catalog = Catalog(spark, location)
    if not catalog.metadata():
        raise FileNotFoundError(f"No catalog has been built at {location}")
    return catalog
