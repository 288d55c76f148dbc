"""Run a predefined corpus query from the command line: ``python -m ledgerflow.llm NAME --data FOLDER --output PATH``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerflow.llm import queries
from ledgerflow.session import build_session, tune_shuffle_partitions
from ledgerflow.sources.tables import Table

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.simhash_duplicates,
        queries.embedding_duplicates,
        queries.repeated_passages,
        queries.source_mix,
        queries.bpe_round_trip,
        queries.token_file_round_trip,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ledgerflow.llm",
        epilog="queries:\n"
        + "\n".join(f"  {name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the corpus tables as <name>.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="table to replace with the result"
    )
    arguments = parser.parse_args(argv)
    spark = spark or build_session(f"ledgerflow {arguments.name}")
    tune_shuffle_partitions(spark, [arguments.data])
    Table(spark, arguments.output).replace(
        QUERIES[arguments.name](spark, arguments.data)
    )


if __name__ == "__main__":
    main()
