"""Load, rebuild and query a racing warehouse."""

import argparse
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from pitwall.runtime.session import build_session
from pitwall.sources.archive import Archive
from pitwall.sources.feeds import FEEDS, Source
from pitwall.sources.landing import DirectoryLayout, LandingZone
from pitwall.sources.raw_tables import declare_raw_tables, query_raw_tables
from pitwall.tables.catalog import Database
from pitwall.tables.layout import Blocks
from pitwall.warehouse.history import WarehouseHistory
from pitwall.warehouse.ingest import LoadReport
from pitwall.warehouse.layers import TABLES, Warehouse
from pitwall.warehouse.orphans import PendingResults
from pitwall.warehouse.pipeline import Pipeline
from pitwall.warehouse.reports import REPORTS, report
from pitwall.warehouse.restatement import restate_race_results


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    blocks = options.race_blocks and Blocks("race_id", *options.race_blocks)
    options.command(
        Warehouse(build_session(), options.warehouse, options.name, blocks), options
    )


def _run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """load and publish every delivery that is not finished yet"""
    _print_loads(_create_pipeline(warehouse, options).run())


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """load and publish one delivery, even an old one; the last write wins"""
    pipeline = _create_pipeline(warehouse, options)
    _print_loads(pipeline.load(options.file_date))
    pipeline.publish(options.file_date)


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """drop both layers with their data and replay all deliveries"""
    _print_loads(_create_pipeline(warehouse, options).rebuild())


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """run a report on the stored tables"""
    _write_or_show(report(warehouse, options.report, options.years), options)


def _rollback(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """undo a delivery and all later ones in every table; needs a history"""
    _write_or_show(WarehouseHistory(warehouse).roll_back(options.file_date), options)


def _before(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """read a table as it stood before a delivery; needs a history"""
    _write_or_show(
        WarehouseHistory(warehouse).read_before(options.table, options.file_date),
        options,
    )


def _restate(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """carry later renames and calendar corrections into the published results and standings"""
    print(
        f"{restate_race_results(warehouse, _create_source(warehouse, options)).count()} race results restated"
    )


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """run a SQL query on the stored tables; with --landing, a feed's bare name means its landed files"""
    for table in (
        *map(warehouse.table, TABLES),
        *map(warehouse.quarantine, FEEDS),
        PendingResults(warehouse).table,
    ):
        table.declare()
    if options.landing:
        raw_db = Database(
            warehouse.spark,
            f"{warehouse.name}_raw",
            f"{warehouse.root}/{warehouse.name}_raw",
        )
        declare_raw_tables(raw_db, _create_source(warehouse, options))
        _write_or_show(query_raw_tables(raw_db, options.query), options)
    else:
        _write_or_show(warehouse.spark.sql(options.query), options)


def _create_source(warehouse: Warehouse, options: argparse.Namespace) -> Source:
    if options.landing:
        layout = DirectoryLayout.BY_FEED if options.by_feed else DirectoryLayout.BY_DATE
        return LandingZone(warehouse.spark, options.landing, layout)
    return Archive(warehouse.spark, options.archive)


def _create_pipeline(warehouse: Warehouse, options: argparse.Namespace) -> Pipeline:
    pipeline_kwargs = {
        "keep_history": options.keep_history,
        "hold_orphans": options.hold_orphans,
    }
    return Pipeline(
        warehouse,
        _create_source(warehouse, options),
        options.data_source,
        **pipeline_kwargs,
    )


def _print_loads(loads: Iterable[LoadReport]) -> None:
    lines = [
        f"{load.file_date} {load.feed}: {load.rows_read} read, {load.rows_refused} refused"
        for load in loads
    ]
    print("\n".join(lines) or "Nothing to load.")


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--warehouse",
        required=True,
        metavar="DIR",
        help="folder that holds the two layers",
    )
    common_args.add_argument(
        "--name",
        default="racing",
        help="prefix of the database names (default: %(default)s)",
    )
    common_args.add_argument(
        "--race-blocks",
        nargs=2,
        type=int,
        metavar=("COUNT", "WIDTH"),
        help="partitions by race id and the ids in a run; the same for every command (default: fitted to each feed)",
    )

    source_args = argparse.ArgumentParser(add_help=False)
    source_group = _add_source_arguments(source_args, required=True)
    source_group.add_argument(
        "--archive", metavar="DIR", help="folder with one Parquet table per feed"
    )

    load_args = argparse.ArgumentParser(add_help=False, parents=[source_args])
    load_args.add_argument(
        "--data-source", required=True, help="supplier to name in every loaded row"
    )
    load_args.add_argument(
        "--keep-history",
        action="store_true",
        help="keep earlier states of all tables from now on",
    )
    load_args.add_argument(
        "--hold-orphans",
        action="store_true",
        help="let results wait for what is listed late",
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", metavar="DIR", help="new folder for the whole result, as Parquet"
    )
    output_args.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print without --output",
    )

    parser = argparse.ArgumentParser(prog="pitwall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, parent: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common_args, parent],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("run", _run, load_args)
    dated_parsers = (
        add_command("load", _load, load_args),
        add_command("rollback", _rollback, output_args),
        add_command("before", _before, output_args),
    )
    for dated_parser in dated_parsers:
        dated_parser.add_argument(
            "file_date", type=date.fromisoformat, help="as yyyy-MM-dd"
        )
    dated_parsers[-1].add_argument("table", choices=TABLES)
    add_command("rebuild", _rebuild, load_args)
    add_command("restate", _restate, source_args)
    report_parser = add_command("report", _report, output_args)
    report_parser.add_argument("report", choices=REPORTS)
    report_parser.add_argument(
        "--years",
        nargs=2,
        type=int,
        metavar=("FIRST", "LAST"),
        help="for the reports on scores",
    )
    sql_parser = add_command("sql", _sql, output_args)
    sql_parser.add_argument("query")
    _add_source_arguments(sql_parser, required=False)
    return parser


def _add_source_arguments(parser: argparse.ArgumentParser, required: bool):
    """Add the landing zone options and return the mutually exclusive group, so callers can add other sources."""
    parser.add_argument(
        "--by-feed",
        action="store_true",
        help="the landing folders are feed=NAME/file_date=DATE",
    )
    source_group = parser.add_mutually_exclusive_group(required=required)
    source_group.add_argument(
        "--landing", metavar="DIR", help="folder of dated deliveries"
    )
    return source_group
