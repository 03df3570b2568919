"""Streaming ingestion of workbooks and staged CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stemwood.functions.text import folder_of
from stemwood.operators.dimensions import build_published_dimensions
from stemwood.operators.frames import join_on
from stemwood.plans.ingest import (
    DEFAULT_OPTIONS,
    IngestOptions,
    build_clean_table,
    inspected,
)
from stemwood.schemas import (
    CLEAN_COLUMNS,
    CSV_RECORD,
    DIMENSIONS,
    SHEET_ROW,
    build_schema,
)
from stemwood.sources.staging import MAX_WHOLE_FILE_BYTES, StagedFiles
from stemwood.streaming.feeds import find_new_empty_files, get_source_dir
from stemwood.streaming.job import StreamJob
from stemwood.workspace import cached, checkpoint, run_concurrently


class WorkbookStream(StreamJob):
    """Maintains the cleaned rows of each workbook's current edition.

    Files in the same folder are editions of one workbook. The current edition is the most recently
    modified valid file, so neither a rejected file nor a late-arriving older file replaces it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        options: IngestOptions = DEFAULT_OPTIONS,
    ):
        super().__init__(spark, output_dir)
        self.options = options
        row_schema = build_schema(["folder", *SHEET_ROW, *CLEAN_COLUMNS])
        self.rows = self._table("clean_rows", row_schema, keys=["folder"])
        self.editions = self._table(
            "editions",
            "folder string, modified_at timestamp, source_file string",
            keys=["folder"],
        )
        self.rejected = self._table(
            "rejected", "source_file string, status string, detail string"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if get_source_dir(batch_df):
            batch_df = batch_df.union(
                find_new_empty_files(batch_df, self.rejected.read())
            )
        with inspected(batch_df) as inspection:
            new_editions_df = checkpoint(
                self._newer_editions(inspection.current_editions(batch_df))
            )
            labelled_df = join_on(
                inspection.labelled_rows(),
                new_editions_df,
                ["source_file"],
                "left_semi",
            )
            clean_df = build_clean_table(labelled_df, self.options)
            with_folder_df = clean_df.withColumn("folder", folder_of("source_file"))
            run_concurrently(
                self.spark,
                partial(
                    self.rows.upsert, with_folder_df, batch_id, deleted=new_editions_df
                ),
                partial(self.rejected.upsert, inspection.rejected(), batch_id),
            )
        # Write this last, so an interrupted batch finds the same new editions on replay.
        self.editions.upsert(new_editions_df, batch_id)

    def _newer_editions(self, incoming_df: DataFrame) -> DataFrame:
        edition_expr = "struct(modified_at, source_file)"
        existing_df = self.editions.read().selectExpr(
            "folder", f"{edition_expr} AS stored"
        )
        joined_df = incoming_df.join(existing_df, "folder", "left")
        return joined_df.filter(f"stored IS NULL OR {edition_expr} > stored").drop(
            "stored"
        )


class StagingStream(StreamJob):
    """Appends valid staged records to a typed table and adds new entries to both dimensions."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        super().__init__(spark, output_dir)
        self.max_whole_bytes = max_whole_bytes
        self.records = self._table(
            "records", build_schema([*CSV_RECORD, *CLEAN_COLUMNS])
        )
        self.quarantine = self._table(
            "quarantine", build_schema([*CSV_RECORD, "reason", "detail", "record"])
        )
        self.dimensions = {
            name: self._table(name, build_schema(columns))
            for name, columns in DIMENSIONS.items()
        }

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        staged = self._staged(batch_df)
        with cached(staged.lines):
            records_df = staged.records()
            writes = [
                (self.records, records_df),
                (self.quarantine, staged.quarantine()),
            ]
            for name, dim_df in build_published_dimensions(records_df).items():
                writes.append(
                    (
                        self.dimensions[name],
                        dim_df.subtract(self.dimensions[name].read()),
                    )
                )
            run_concurrently(
                self.spark,
                *(partial(table.upsert, df, batch_id) for table, df in writes),
            )

    def _staged(self, batch_df: DataFrame) -> StagedFiles:
        """Load the batch's staged files.

        Directory sources use the same reader as batch jobs. The stream limits the file count.
        """
        source_dir = get_source_dir(batch_df)
        if source_dir is None:
            return StagedFiles.from_table(batch_df)
        empty_files_df = find_new_empty_files(
            batch_df, self.quarantine.read().filter("record_no = 0")
        )
        lines_df = StagedFiles.from_table(
            empty_files_df.selectExpr("csv_path", "'' AS content")
        ).lines
        if paths := [row.path for row in batch_df.collect()]:
            new_files = StagedFiles.from_location(
                self.spark, source_dir, self.max_whole_bytes, paths
            )
            lines_df = lines_df.unionByName(new_files.lines)
        return StagedFiles(lines_df)
