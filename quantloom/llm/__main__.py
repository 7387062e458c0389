"""Command-line interface for corpus queries: ``python -m quantloom.llm QUERY --data-dir IN --output OUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from quantloom.llm import queries
from quantloom.runtime import session

QUERIES = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.simhash_groups,
    queries.jaccard_groups,
    queries.source_divergences,
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.url_verdicts,
    queries.nearest_neighbours,
    queries.token_round_trip,
    queries.formatted_conversations,
    queries.repaired_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m quantloom.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=inspect.getdoc(query),
            description=inspect.getdoc(query),
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
