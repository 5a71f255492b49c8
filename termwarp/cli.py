"""CLI with one subcommand per job. Required parameters are positional; the rest are options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_type_hints

from pyspark.sql.streaming import StreamingQuery

from termwarp.jobs import (
    classification,
    delivered,
    loading,
    models,
    prediction,
    profiles,
    refreshing,
    series,
    upkeep,
)
from termwarp.queries.catalog import describe_queries, run_query
from termwarp.session import build_session
from termwarp.streaming.classification import (
    classify_news_stream,
    classify_sentiment_stream,
    extend_review_index,
)
from termwarp.streaming.counts import count_review_terms, count_weekly_words
from termwarp.streaming.edits import track_edits
from termwarp.streaming.runner import Feed
from termwarp.streaming.series import score_pairs_stream

JOBS = (
    profiles.class_profiles,
    classification.classify_news,
    classification.classify_sentiment,
    series.score_series_pairs,
    series.find_motifs,
    loading.load_deliveries,
    delivered.classify_deliveries,
    models.fit_news_model,
    models.condense_news_model,
    models.build_review_index,
    models.fit_news_bayes,
    models.fit_sentiment_logistic,
    prediction.predict,
    models.cluster_news,
    upkeep.store_articles,
    upkeep.merge_edits,
    upkeep.count_news_terms,
    upkeep.refresh_news_vocabulary,
    upkeep.compact_model,
    upkeep.backfill_news_predictions,
    refreshing.save_news_predictions,
    refreshing.refresh_news_predictions,
    classify_news_stream,
    classify_sentiment_stream,
    extend_review_index,
    score_pairs_stream,
    count_weekly_words,
    count_review_terms,
    track_edits,
    run_query,
)


def _add_parameters(parser: argparse.ArgumentParser, func: Callable) -> None:
    hints = get_type_hints(func)
    for name, parameter in inspect.signature(func).parameters.items():
        arg_type = (get_args(hints[name]) or [hints[name]])[0]
        option = f"--{name.replace('_', '-')}"
        if name == "spark":
            continue
        if arg_type is Feed:
            _add_parameters(parser, Feed)
        elif parameter.default is parameter.empty:
            parser.add_argument(name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            default = parameter.default
            parser.add_argument(
                option, type=arg_type, default=default, help=f"default: {default}"
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="termwarp")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        if job is run_query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = f"queries:\n{describe_queries()}"
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its result, or await termination if it is a streaming job."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    if "feed" in inspect.signature(job).parameters:
        args["feed"] = Feed(**{name: args.pop(name) for name in get_type_hints(Feed)})
    logging.basicConfig()
    logging.getLogger("termwarp").setLevel(logging.INFO)
    result = job(build_session(f"termwarp {job.__name__}"), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        print(result)
