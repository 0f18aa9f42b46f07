"""Synonym-aware standing search: run a service job or a predefined query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearsay.functions.geo import Region
from nearsay.jobs import (
    corpus,
    dictionary,
    documents,
    maintenance,
    model,
    registry,
    search,
)
from nearsay.plans.catalogue import all_queries
from nearsay.session import build_session
from nearsay.streaming import activity, delivery, feed, registration, service, upkeep

JOBS = (
    model.import_word_vectors,
    dictionary.load_model_synonyms,
    dictionary.load_synonym_files,
    dictionary.export_synonym_files,
    registry.register_dictionary_words,
    registry.refresh_queries,
    registry.retire_queries,
    documents.backfill_archive,
    documents.compact_store,
    corpus.load_corpus_files,
    search.search_index,
    maintenance.read_table,
    maintenance.compact_table,
    feed.start_region_feed,
    feed.start_topic_monitor,
    registration.start_subscription_requests,
    registration.start_subscription_state,
    registration.start_registration,
    delivery.start_store_and_deliver,
    delivery.start_deliver_once,
    delivery.start_publishing,
    delivery.start_match_and_publish,
    delivery.start_subscriber_feeds,
    service.start_live_service,
    service.start_event_time_service,
    upkeep.start_dictionary_loads,
    upkeep.start_index_updates,
    activity.start_match_rates,
    activity.start_trending_queries,
    activity.start_match_bursts,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("nearsay").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(
        f"nearsay {function.__name__}"
    )
    result = function(spark, **options)
    if isinstance(result, DataFrame) and save_to:
        result.write.parquet(save_to)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif isinstance(result, (StreamingQuery, list)):
        _await_streams(result if isinstance(result, list) else [result])


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and query, deriving options from function signatures."""
    parser = argparse.ArgumentParser(prog="nearsay", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, function in all_queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, function: Callable
) -> None:
    doc = inspect.getdoc(function).replace("``", "'")
    command = subparsers.add_parser(
        name, help=doc.split("\n")[0].replace("%", "%%"), description=doc
    )
    command.set_defaults(function=function)
    type_hints = get_type_hints(function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        param_type = type_hints[parameter.name]
        if param_type is bool:
            command.add_argument(flag, action="store_true")
            continue
        parse = (
            _region
            if param_type is Region
            else int if int in (param_type, *get_args(param_type)) else str
        )
        if parameter.default is parameter.empty:
            command.add_argument(flag, type=parse, required=True)
        else:
            command.add_argument(
                flag, type=parse, default=parameter.default, help="default: %(default)s"
            )
    if type_hints["return"] is DataFrame:
        command.add_argument(
            "--save-to", help="a new Parquet folder for all rows, in place of a preview"
        )


def _region(text: str) -> Region:
    try:
        return Region(*map(float, text.split(",")))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            "expected WEST,SOUTH,EAST,NORTH in degrees"
        ) from error


def _await_streams(streams: list[StreamingQuery]) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([stream.awaitTermination(1) for stream in streams]):
            continue
    finally:
        for stream in streams:
            stream.stop()
