"""Run a corpus query over a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfwright.llm import queries
from shelfwright.session import build_session

COMMANDS = {
    "toxicity": queries.toxicity_scores,
    "licenses": queries.license_findings,
    "contamination": queries.benchmark_overlap,
    "likelihood": queries.document_likelihoods,
    "tokens": queries.token_round_trip,
    "similar": queries.similar_documents,
    "fingerprints": queries.document_fingerprints,
    "languages": queries.document_languages,
    "repeats": queries.repeated_passages,
    "personal-data": queries.personal_data,
    "runs": queries.periodic_runs,
    "clusters": queries.embedding_clusters,
    "simhash": queries.simhash_groups,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        prog="python -m shelfwright.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="the folder that holds documents.parquet or embeddings.parquet",
        )
        subparser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = spark or build_session(f"shelfwright.llm {args.command}")
    COMMANDS[args.command](spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
