"""Corpus preparation CLI: ``python -m clipledger.llm <query> --data <folder> --output <folder>``."""

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from clipledger.llm import queries
from clipledger.session import build_session
from clipledger.sources.tables import get_table_path

Query = Callable[[SparkSession, str], DataFrame]

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_rules,
        queries.compression_quality,
        queries.toxicity,
        queries.language_id,
        queries.url_filter,
        queries.exact_dedup,
        queries.near_dedup,
        queries.substring_dedup,
        queries.source_mix,
        queries.sentence_pieces,
    )
}


def main(
    choices: Mapping[str, Query] = QUERIES, argv: Sequence[str] | None = None
) -> None:
    """Run the selected query and write a new Parquet table. The query name is optional if ``choices`` has one entry."""
    parser = argparse.ArgumentParser(
        description="Prepare a text corpus for language-model training."
    )
    parser.add_argument(
        "query",
        choices=choices,
        nargs=None if len(choices) > 1 else "?",
        default=next(iter(choices)),
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and pages",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which the result becomes a new Parquet table",
    )
    args = parser.parse_args(argv)
    spark = build_session(f"clipledger {args.query}")
    output_path = get_table_path(args.output, args.query)
    choices[args.query](spark, args.data).write.parquet(output_path)
    print(output_path)
