"""Backfill queries that replay stored tables through a streaming job and return its output."""

from pyspark.sql import DataFrame, SparkSession

from stemwood.queries.inputs import forest, publish_catalog_copy
from stemwood.schemas import CURATED_COLUMNS
from stemwood.sources.catalog import LAST_CHANGE_ID
from stemwood.sources.tables import load_table
from stemwood.streaming.changes import ChangeStream
from stemwood.streaming.feeds import replay_table
from stemwood.streaming.files import StagingStream, WorkbookStream
from stemwood.streaming.inventory import InventoryStream, union_feeds
from stemwood.streaming.measurements import RangeMonitor, TreeStateStream, VolumeStream
from stemwood.workspace import new_scratch_dir


def stream_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks incrementally, keeping the clean rows of each one's latest valid edition."""
    job = WorkbookStream(spark, new_scratch_dir(spark, "workbook-stream"))
    job.catch_up(replay_table(spark, data_dir, "workbook_files", "modified_at"))
    return job.rows.read().drop("folder")


def stream_staging_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged files incrementally, update both dimensions and return the typed records."""
    job = StagingStream(spark, new_scratch_dir(spark, "staging-stream"))
    job.catch_up(replay_table(spark, data_dir, "staging_files", "modified_at"))
    return job.records.read()


def stream_tree_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid incoming measurement exactly once, with its computed volume."""
    _, plots, catalog = forest(spark, data_dir)
    job = VolumeStream(plots, catalog, new_scratch_dir(spark, "volume-stream"))
    job.catch_up(replay_table(spark, data_dir, "tree_measurements", "received_at"))
    return job.volumes.read()


def stream_daily_range_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-volume, out-of-range and late-arriving measurements per day and state."""
    _, plots, catalog = forest(spark, data_dir)
    job = RangeMonitor(plots, catalog, new_scratch_dir(spark, "range-monitor"))
    job.catch_up(replay_table(spark, data_dir, "tree_measurements", "received_at"))
    return job.days.read()


def stream_latest_tree_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each tree's latest size and last known height from the measurement feed."""
    job = TreeStateStream(spark, new_scratch_dir(spark, "tree-state"))
    job.catch_up(replay_table(spark, data_dir, "tree_measurements", "received_at"))
    return job.trees.read()


def stream_equation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the equation change feed to a published copy of the catalog."""
    catalog = publish_catalog_copy(spark, data_dir)
    job = ChangeStream(catalog, new_scratch_dir(spark, "change-stream"))
    job.catch_up(replay_table(spark, data_dir, "equation_changes", "received_at"))
    return catalog.facts().select(*CURATED_COLUMNS, LAST_CHANGE_ID)


def maintain_tree_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the yearly inventory incrementally from the measurement and catalog change feeds."""
    catalog = publish_catalog_copy(spark, data_dir)
    plots = load_table(spark, data_dir, "plots")
    job = InventoryStream(catalog, plots, new_scratch_dir(spark, "inventory-stream"))
    measurements = replay_table(spark, data_dir, "tree_measurements", "received_at")
    changes = replay_table(spark, data_dir, "equation_changes", "received_at")
    job.catch_up(union_feeds(measurements, changes))
    return job.inventory()
