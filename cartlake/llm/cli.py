"""Run one corpus query on a folder of tables."""

import argparse
from collections.abc import Sequence

from cartlake.llm import queries
from cartlake.session import session_builder

QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity,
        queries.exact_dedup,
        queries.line_dedup,
        queries.jaccard_join,
        queries.decontamination,
        queries.secret_scan,
        queries.personal_data,
        queries.token_counts,
        queries.piece_encoding,
        queries.token_files,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartlake.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "folder",
        help="holds documents.parquet, and labels.parquet or benchmark.parquet if needed",
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default, print its first rows",
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](
        session_builder("cartlake-corpus").getOrCreate(), args.folder
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50)
