"""Run a training-data query on a directory of standard tables and write the result to a table named after the query."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quipuflow.llm import queries
from quipuflow.session import build_session
from quipuflow.sources.sinks import write_table

QUERIES = (
    queries.quality_divergence,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.repeated_passage_cuts,
    queries.benchmark_contamination,
    queries.byte_pair_round_trip,
    queries.token_length_histogram,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="quipuflow.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir")
        subparser.add_argument("output_dir")
    options = parser.parse_args(argv)
    result_df = options.query(spark or build_session(options.master), options.data_dir)
    name = options.query.__name__
    print(
        f"{options.output_dir}/{name}: {write_table(result_df, options.output_dir, name).count()} rows"
    )


if __name__ == "__main__":
    main()
