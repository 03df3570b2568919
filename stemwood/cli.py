"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from stemwood.plans import curation, fitting, layout
from stemwood.plans.audit import audit_catalog
from stemwood.plans.build import build_catalog
from stemwood.plans.export import export_catalog_csv, export_parquet
from stemwood.plans.extend import extend_catalog
from stemwood.plans.ingest import (
    IngestOptions,
    ingest_workbooks,
    report_workbooks,
    scan,
)
from stemwood.plans.inventory import build_inventory
from stemwood.plans.merge import merge_changes
from stemwood.plans.reclaim import reclaim_space
from stemwood.plans.workflow import run_workflow
from stemwood.queries.registry import QUERIES
from stemwood.schemas import FACT_TABLE, RESPONSE_VARIABLE
from stemwood.session import build_session
from stemwood.sources.catalog import Catalog, open_catalog
from stemwood.sources.formats import write_parquet
from stemwood.sources.ownership import OwnFiles
from stemwood.sources.staging import StagedFiles
from stemwood.sources.tables import read_table
from stemwood.streaming import feeds
from stemwood.streaming.changes import ChangeStream
from stemwood.streaming.files import StagingStream, WorkbookStream
from stemwood.streaming.inventory import InventoryStream, union_feeds
from stemwood.streaming.measurements import RangeMonitor, TreeStateStream, VolumeStream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_ARGUMENTS = {
    "workbooks": {"help": "folder, glob or file with xlsx workbooks"},
    "csv": {"help": "folder, glob or file with staged CSV"},
    "catalog": {"help": "folder of the catalog"},
    "changes": {"help": "Parquet table of corrections"},
    "measurements": {"help": "Parquet table of tree measurements"},
    "plots": {"help": "Parquet table of plots"},
    "felled_trees": {"help": "Parquet table of felled sample trees"},
    "taxon_names": {"help": "Parquet table of listed taxon names"},
    "table": {"help": "Parquet table"},
    "output": {"help": "folder for the results"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "data_dir": {"help": "folder with the input tables"},
    "--output": {
        "help": "new folder to store the result in, instead of showing its first rows"
    },
    "--sheet": {"action": "append", "help": "decode only this sheet; may be repeated"},
    "--response": {"default": RESPONSE_VARIABLE, "help": "what the equations estimate"},
    "--all-aliases": {
        "action": "store_true",
        "help": "also replace DN, dap and Ht in formulas",
    },
    "--database": {
        "help": "keep views of the catalog's tables current in this SQL database"
    },
    "--allow-empty": {
        "action": "store_true",
        "help": "publish even if no record can be loaded",
    },
    "--interval": {"help": "keep looking for input this often, such as '1 minute'"},
    "--reclaim": {
        "action": "store_true",
        "help": "free this run's own files once superseded",
    },
}
_INGEST_FLAGS = ("--response", "--all-aliases")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _build_ingest_options(args: Arguments) -> IngestOptions:
    return IngestOptions(response=args.response, documented_aliases=args.all_aliases)


def _print_catalog_metadata(catalog: Catalog, args: Arguments) -> None:
    if args.database:
        catalog.register(args.database)
    for key, value in catalog.metadata().items():
        print(f"{key}: {value}")


@_register_command(
    "run", "workbooks", "output", *_INGEST_FLAGS, "--allow-empty", "--database"
)
def _run(spark: SparkSession, args: Arguments) -> None:
    """Run ingest, build and export end to end, resuming an interrupted run."""
    options = _build_ingest_options(args)
    _print_catalog_metadata(
        run_workflow(spark, args.workbooks, args.output, options, args.allow_empty),
        args,
    )


@_register_command("scan", "workbooks", "output", "--sheet")
def _scan(spark: SparkSession, args: Arguments) -> None:
    """Decode workbooks into a table of text cells, and list the unreadable files."""
    scan(spark, args.workbooks, args.output, args.sheet)


@_register_command("check", "workbooks", "output")
def _check(spark: SparkSession, args: Arguments) -> None:
    """Dry-run an ingest, writing only the run log."""
    report_workbooks(spark, args.workbooks, args.output)


@_register_command("ingest", "workbooks", "output", *_INGEST_FLAGS)
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Convert workbooks to cleaned CSV and write a run log."""
    ingest_workbooks(spark, args.workbooks, args.output, _build_ingest_options(args))


@_register_command(
    "build", "csv", "catalog", "--allow-empty", "--database", "--reclaim"
)
def _build(spark: SparkSession, args: Arguments) -> None:
    """Build a catalog from staged CSV as a full refresh."""
    with OwnFiles(spark).recording() as owned_files:
        catalog = build_catalog(
            spark, args.csv, args.catalog, allow_empty=args.allow_empty
        )
    if args.reclaim:
        reclaim_space(catalog, owned_files)
    _print_catalog_metadata(catalog, args)


@_register_command("merge", "changes", "catalog", "--database", "--reclaim")
def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge curators' corrections into a catalog."""
    catalog = open_catalog(spark, args.catalog)
    with OwnFiles(spark).recording() as owned_files:
        merge_changes(catalog, read_table(spark, args.changes, "equation_changes"))
    if args.reclaim:
        reclaim_space(catalog, owned_files)
    _print_catalog_metadata(catalog, args)


@_register_command(
    "extend", "workbooks", "csv", "catalog", "output", *_INGEST_FLAGS, "--database"
)
def _extend(spark: SparkSession, args: Arguments) -> None:
    """Insert new applications from workbooks and staged CSV into a catalog, then export it."""
    catalog = open_catalog(spark, args.catalog)
    extend_catalog(
        catalog, args.workbooks, args.csv, args.output, _build_ingest_options(args)
    )
    _print_catalog_metadata(catalog, args)


@_register_command("audit", "catalog", "output")
def _audit(spark: SparkSession, args: Arguments) -> None:
    """Audit a stored catalog's keys, derived columns and row count; fail on any violation."""
    violations = audit_catalog(spark, args.catalog, args.output)
    totals = violations.groupBy("table_name", "violation").sum("n_rows").collect()
    if totals:
        raise ValueError(
            "; ".join("{}: {} in {} rows".format(*total) for total in sorted(totals))
        )


@_register_command("harmonize", "catalog", "taxon_names", "output")
def _harmonize(spark: SparkSession, args: Arguments) -> None:
    """Write an equation library deduplicated per taxon, and map all applications to it."""
    applications = open_catalog(spark, args.catalog).table(FACT_TABLE)
    taxon_names = read_table(spark, args.taxon_names, "taxon_names")
    curation.harmonize(applications, taxon_names, args.output)


@_register_command("cluster", "catalog", "output")
def _cluster(spark: SparkSession, args: Arguments) -> None:
    """Write copies of a catalog clustered by taxon, location, source and level for fast lookups."""
    layout.cluster_for_lookups(
        open_catalog(spark, args.catalog).table(FACT_TABLE), args.output
    )


@_register_command("export-parquet", "csv", "output")
def _export_parquet(spark: SparkSession, args: Arguments) -> None:
    """Write staged CSV as Snappy and ZSTD Parquet, and report both sizes."""
    export_parquet(StagedFiles.from_location(spark, args.csv).records(), args.output)


@_register_command("export-csv", "catalog", "output")
def _export_csv(spark: SparkSession, args: Arguments) -> None:
    """Write a catalog as portable CSV."""
    export_catalog_csv(open_catalog(spark, args.catalog).table(FACT_TABLE), args.output)


@_register_command("compact", "table", "output")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a table's small files into fewer, larger files in a new directory."""
    layout.compact_table(spark, args.table, args.output).show()


@_register_command("inventory", "measurements", "plots", "catalog", "output")
def _inventory(spark: SparkSession, args: Arguments) -> None:
    """Build a yearly inventory with one volume per tree from field measurements."""
    build_inventory(
        read_table(spark, args.measurements, "tree_measurements"),
        read_table(spark, args.plots, "plots"),
        open_catalog(spark, args.catalog).table(FACT_TABLE),
        args.output,
    )


@_register_command("fit", "felled_trees", "plots", "taxon_names", "output")
def _fit(spark: SparkSession, args: Arguments) -> None:
    """Fit logarithmic and power equations per taxon, and one volume model for all taxa."""
    felled_trees = read_table(spark, args.felled_trees, "felled_trees")
    plots = read_table(spark, args.plots, "plots")
    taxon_names = read_table(spark, args.taxon_names, "taxon_names")
    fitting.write_log_equations(felled_trees, args.output)
    fitting.write_power_equations(felled_trees, args.output)
    fitting.train_volume_model(felled_trees, plots, taxon_names, args.output)


@_register_command(
    "watch-workbooks", "workbooks", "output", *_INGEST_FLAGS, "--interval"
)
def _watch_workbooks(spark: SparkSession, args: Arguments) -> None:
    """Ingest workbooks as they arrive, keeping the latest valid version per directory."""
    job = WorkbookStream(spark, args.output, _build_ingest_options(args))
    job.start(
        feeds.watch_workbooks(spark, args.workbooks), args.interval
    ).awaitTermination()


@_register_command("watch-csv", "csv", "output", "--interval")
def _watch_csv(spark: SparkSession, args: Arguments) -> None:
    """Load staged CSV files into Parquet as they arrive."""
    job = StagingStream(spark, args.output)
    job.start(
        feeds.read_staged_file_stream(spark, args.csv), args.interval
    ).awaitTermination()


@_register_command(
    "watch-changes",
    "changes",
    "catalog",
    "output",
    "--interval",
    "--database",
    "--reclaim",
)
def _watch_changes(spark: SparkSession, args: Arguments) -> None:
    """Apply corrections to a catalog as they arrive."""
    catalog = open_catalog(spark, args.catalog)
    _print_catalog_metadata(catalog, args)
    job = ChangeStream(catalog, args.output)
    stream_df = feeds.read_table_stream(spark, args.changes, "equation_changes")
    job.start(stream_df, args.interval, args.reclaim).awaitTermination()


@_register_command(
    "watch-inventory",
    *(
        "measurements",
        "changes",
        "plots",
        "catalog",
        "output",
        "--interval",
        "--reclaim",
    ),
)
def _watch_inventory(spark: SparkSession, args: Arguments) -> None:
    """Update a catalog and the yearly inventory as measurements and corrections arrive."""
    plots = read_table(spark, args.plots, "plots")
    job = InventoryStream(open_catalog(spark, args.catalog), plots, args.output)
    stream_df = union_feeds(
        feeds.read_table_stream(spark, args.measurements, "tree_measurements"),
        feeds.read_table_stream(spark, args.changes, "equation_changes"),
    )
    job.start(stream_df, args.interval, args.reclaim).awaitTermination()


@_register_command(
    "watch-measurements", "measurements", "plots", "catalog", "output", "--interval"
)
def _watch_measurements(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update tree volumes, the daily range monitor and each tree's latest size."""
    plots = read_table(spark, args.plots, "plots")
    applications = open_catalog(spark, args.catalog).table(FACT_TABLE)
    jobs = (
        VolumeStream(plots, applications, f"{args.output}/volumes"),
        RangeMonitor(plots, applications, f"{args.output}/monitor"),
        TreeStateStream(spark, f"{args.output}/trees"),
    )
    stream_df = feeds.read_table_stream(spark, args.measurements, "tree_measurements")
    active_queries = [job.start(stream_df, args.interval) for job in jobs]
    # Poll each query with a short timeout so that a failure in any of them is raised.
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


@_register_command("query", "name", "data_dir", "--output")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a data directory."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stemwood", description="Tree-volume equations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Cluster configuration comes from ``spark-submit`` when launched with it."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stemwood").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        handler(build_session(), args)
    except (AnalysisException, OSError, ValueError) as exc:
        raise SystemExit(f"stemwood {args.command}: {exc}") from exc
