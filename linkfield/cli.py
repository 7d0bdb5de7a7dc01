"""Command-line interface: one subcommand per job, with arguments derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from linkfield.jobs import (
    clustering,
    edge_tables,
    followers,
    incidents,
    pagerank,
    streams,
    triangles,
)
from linkfield.plans import discover_queries
from linkfield.session import build_session
from linkfield.storage.folders import Folder, Location
from linkfield.storage.sinks import write_table


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Run a named query on a directory of tables and optionally write the result as Parquet."""
    result = discover_queries()[name](spark, data_dir)
    return write_table(result, Folder(spark, output)) if output else result


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "filter-edges": followers.filter_edges,
    "rank-followers": followers.rank_followers,
    "count-by-line": followers.count_by_line,
    "count-by-token": followers.count_by_token,
    "triangles-staged": triangles.count_in_stages,
    "triangles-votes": triangles.list_by_votes,
    "triangles-walks": triangles.count_walks,
    "triangles-probe": triangles.count_by_probe,
    "pagerank": pagerank.rank_graph,
    "pagerank-square": pagerank.rank_square,
    "pagerank-chains": pagerank.rank_chains,
    "pagerank-resume": pagerank.resume,
    "pagerank-converge": pagerank.rank_until_converged,
    "pagerank-refresh": pagerank.refresh_ranks,
    "clean-locations": incidents.clean_locations,
    "hotspots": incidents.fit_hotspots,
    "dense-hotspots": incidents.find_dense_hotspots,
    "kmeans-sweep": clustering.sweep,
    "kmeans-list": clustering.cluster_for_listed_ks,
    "kmeans-composition": clustering.export_composition,
    "kmeans-elbow-table": clustering.export_elbow_table,
    "kmeans-read-curve": clustering.elbow_of_curve,
    "kmeans-choose-k": clustering.fit_at_elbow,
    "kmeans-best-start": clustering.best_of_starts,
    "kmeans-zones": clustering.fit_zones,
    "load-edges": edge_tables.load_edge_files,
    "compact-edges": edge_tables.compact_edges,
    "renumber-accounts": edge_tables.renumber_accounts,
    "merge-changes": edge_tables.merge_changes,
    "upsert-incidents": incidents.upsert_reports,
    "stream-followers": streams.count_followers,
    "stream-activity": streams.count_daily_activity,
    "stream-edges": streams.track_edges,
    "stream-closures": streams.report_closures,
    "stream-incidents": streams.assign_reports,
    "stream-weekly": streams.watch_clusters,
    "stream-kmeans": streams.learn_centers,
    "query": run_query,
}

# Integer arguments have a minimum of 1 unless overridden here.
MIN_ARGUMENT_VALUES = {"rounds": 0, "seed": -(2**63), "max_id": -(2**63)}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkfield", description="Graph and point analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print (default: 20)"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. The exit code is 2 for a usage error and 1 for a failed run."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    rows_to_show = arguments.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("linkfield").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"linkfield {command}")
    try:
        result = COMMANDS[command](spark, **arguments)
        if rows_to_show > 0:
            result.show(rows_to_show, truncate=False)
    except (FileExistsError, ValueError, PySparkException) as error:
        print(f"linkfield {command}: {error}", file=sys.stderr)
        return 1
    return 0


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: type
) -> None:
    name = parameter.name
    type_args = typing.get_args(hint) or (hint,)
    options: dict[str, object] = {}
    if name == "name":
        options = {
            "choices": sorted(discover_queries()),
            "metavar": name,
            "help": "one of %(choices)s",
        }
    elif typing.get_origin(hint) is typing.Literal:
        options["choices"] = type_args
    elif bool in type_args:
        options["action"] = "store_true"
    elif int in type_args:
        options["type"] = _make_int_parser(MIN_ARGUMENT_VALUES.get(name, 1))
    elif float in type_args:
        options["type"] = float
    if parameter.default is parameter.empty:
        parser.add_argument(name, **options)
    else:
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, help="(default: %(default)s)", **options
        )


def _make_int_parser(min_value: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < min_value:
            raise argparse.ArgumentTypeError(f"must be at least {min_value}")
        return int(text)

    return integer
