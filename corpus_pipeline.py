"""Corpus preprocessing pipeline: toxicity filtering, line and near-duplicate removal, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last returns exactly its input columns, regardless of
their names. Empty input produces empty output, null and empty texts pass all filters, and texts are never
truncated.

    spark-submit --py-files cartlake.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py FOLDER OUTPUT
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cartlake.llm.decontamination import drop_contaminated, find_contamination
from cartlake.llm.jaccard_join import JaccardJoin
from cartlake.llm.line_dedup import dedup_lines
from cartlake.llm.piece_codec import encode_pieces
from cartlake.llm.queries import PIECE_MODEL, read_table, train_toxicity_model
from cartlake.llm.toxicity import score_toxicity
from cartlake.llm.vocabularies import tokenizer_path
from cartlake.scratch import IterationState
from cartlake.session import session_builder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a model trained on ``labels``. Duplicate rows and null ids are scored normally."""
    scored_df = score_toxicity(
        _wrap_in_struct(docs), train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(col("predicted") == 0).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each only under the lowest ``doc_id`` (nulls last).

    No rows are dropped. ``n_chars``, if present, is recomputed when the text changes.
    """
    deduplicated_df = dedup_lines(_wrap_in_struct(docs))
    document = col("document")
    for name, value in {"text": col("text"), "n_chars": length("text")}.items():
        if name in docs.columns:
            updated_value = when(
                col("n_dropped") > 0, value.cast(docs.schema[name].dataType)
            )
            document = document.withField(
                name, updated_value.otherwise(col("document")[name])
            )
    return deduplicated_df.select(document.alias("document")).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ``doc_id`` per connected component.

    Two documents are connected if their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return JaccardJoin(docs).without_near_copies()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows where at least 5% of the words overlap the benchmark, regardless of ``doc_id``."""
    contamination_df = find_contamination(
        _wrap_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return drop_contaminated(contamination_df).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``ids``, ``n_tokens`` and ``round_trip``.

    Existing columns with these names are overwritten. Null text produces no token ids.
    """
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL)).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_state = IterationState()
    for _, stage in STAGES:
        docs = checkpoint_state.advance_by(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Copy each row into a ``document`` struct so that columns added by an operator cannot overwrite the originals."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and encode a corpus.")
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), args.folder).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
