"""Named queries over a folder containing the ``documents``, ``benchmark`` and ``labels`` tables.

Each query applies one operator to all documents and reports large outputs, such as texts and spans, as digests.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from cartlake.llm.decontamination import find_contamination
from cartlake.llm.exact_dedup import find_exact_duplicates
from cartlake.llm.jaccard_join import JaccardJoin, SimilarityConfig
from cartlake.llm.line_dedup import dedup_lines
from cartlake.llm.personal_data import find_personal_data
from cartlake.llm.personal_labelers import BASE_ENTITY_TYPES
from cartlake.llm.piece_codec import encode_pieces
from cartlake.llm.secret_scan import SECRET_PATTERNS, find_secrets
from cartlake.llm.token_counts import count_tokens
from cartlake.llm.token_files import SequenceLayout, read_documents, write_token_files
from cartlake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from cartlake.llm.vocabularies import tokenizer_path
from cartlake.scratch import create_temp_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's documents, excluding held-out labels."""
    train_labels_df = read_table(spark, folder, "labels").filter(~held_out())
    return train_toxicity(read_table(spark, folder, "documents"), train_labels_df)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's position and token id checksum."""
    output_path = f"{create_temp_dir(spark, 'tokens')}/files"
    write_token_files(
        read_table(spark, folder, "documents"),
        output_path,
        tokenizer_path(BYTE_TOKENIZER),
        SequenceLayout(end_id=2),
    )
    return read_documents(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its group of identical shingle sets.

    Near duplicates have a Jaccard similarity of at least 0.85 over four-word shingles.
    """
    config = SimilarityConfig(shingle_words=4, threshold=0.85)
    return JaccardJoin(read_table(spark, folder, "documents"), config).components()


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matched items."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag those over a 4096-token context length."""
    counts_df = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path(PIECE_MODEL), limit=4096
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and return each document's line counts and output digest."""
    deduped_df = dedup_lines(read_table(spark, folder, "documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credentials detected in each document."""
    return _build_span_report(
        find_secrets(read_table(spark, folder, "documents")), "secrets", SECRET_PATTERNS
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the personal data (PII) detected in each document."""
    return _build_span_report(
        find_personal_data(read_table(spark, folder, "documents")),
        "personal_data",
        BASE_ENTITY_TYPES,
    )


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded_df = encode_pieces(
        read_table(spark, folder, "documents"), tokenizer_path(PIECE_MODEL)
    )
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trip")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and number of toxic passages."""
    scored_df = score_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    n_passages = size("toxic_passages").cast("long").alias("n_passages")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", n_passages
    )


def _build_span_report(
    scanned_df: DataFrame, spans_col: str, base_kinds: Collection[str]
) -> DataFrame:
    """Return per-kind counts and a digest of the spans found by fixed patterns, plus a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    )
