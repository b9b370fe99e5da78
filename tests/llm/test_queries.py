"""Tests for the named queries and the corpus pipeline, using sample data and synthetic datasets."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from cartlake.llm import cli, queries, statements
from cartlake.llm.vocabularies import tokenizer_path
from cartlake.scratch import create_temp_dir
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

SQL_BY_QUERY = {
    queries.exact_dedup: statements.EXACT_DEDUP,
    queries.line_dedup: statements.LINE_DEDUP,
    queries.jaccard_join: statements.JACCARD_JOIN,
    queries.decontamination: statements.DECONTAMINATION,
}
FOOTER = "This footer stands under many pages."
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 120, vocabulary=600) for doc_id in range(100)
}
# "zorble" is a made-up placeholder for a toxic word.
TOXIC_DOCS = {
    doc_id: f"zorble {generate_text(doc_id, 120, vocabulary=600)} zorble"
    for doc_id in range(100, 130)
}
INJECTED_DOCS = {
    200: f"{generate_text(200, 50)}\n{FOOTER}",
    201: f"{generate_text(201, 50)}\n{FOOTER.upper()}",
    202: f"{CLEAN_DOCS[2]} and two more",
    203: f"{generate_text(203, 100)} {generate_text(-1, 20, 10**6)}",
    204: f"{generate_text(204, 1000)} {generate_text(-1, 20, 10**6)}",
}


def write_dataset(data_dir, rows, labels=(), benchmark=()) -> str:
    def write(table_name: str, records, **columns) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in records], pa.schema(columns)
        )
        pq.write_table(table, data_dir / f"{table_name}.parquet")

    document_rows = [(doc_id, text, text and len(text) or 0) for doc_id, text in rows]
    write(
        "documents",
        document_rows,
        doc_id=pa.int64(),
        text=pa.string(),
        n_chars=pa.int64(),
    )
    write("labels", labels, doc_id=pa.int64(), toxic=pa.int32())
    write("benchmark", benchmark, item_id=pa.int64(), text=pa.string())
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    rows = (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()
    return write_dataset(
        tmp_path_factory.mktemp("planted"),
        rows,
        labels,
        [(1, generate_text(-1, 20, 10**6))],
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(SQL_BY_QUERY[query])
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_token_queries_match_reference_tokenizers(spark, small_sample_dir):
    table = pq.read_table(f"{small_sample_dir}/documents.parquet").sort_by("doc_id")
    doc_ids = table["doc_id"].to_pylist()
    texts = table["text"].to_pylist()
    piece_ids = SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_MODEL)
    ).encode(texts)
    counts = [
        (n, len(text.encode()), len(ids), len(ids) > 4096)
        for n, text, ids in zip(doc_ids, texts, piece_ids)
    ]
    assert_same_rows(queries.token_counts(spark, small_sample_dir), counts)
    expected_encodings = [
        (doc_id, ids, len(ids), True) for doc_id, ids in zip(doc_ids, piece_ids)
    ]
    assert_same_rows(
        queries.piece_encoding(spark, small_sample_dir), expected_encodings
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    token_ids = [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    checksums = [
        zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))
        for ids in token_ids
    ]
    expected_index = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_same_rows(queries.token_files(spark, small_sample_dir), expected_index)


def test_scanners_report_counts_digest_and_all_spans(spark, tmp_path):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    # The credentials and the address are fake test data.
    text = f"é 10.0.0.1 a@example.org token={'ab' * 16} key q7Zk2xWp9LmB4vTc"
    data_dir = write_dataset(tmp_path, [(1, text), (2, None)])
    pattern_spans = "assign:25:63,hex:31:63"
    pii_spans = "email:11:24,ip:2:10"
    secrets = [
        (1, 1, 0, 1, sha256_hex(pattern_spans), f"{pattern_spans},novel:68:84"),
        (2, 0, 0, 0, sha256_hex(""), ""),
    ]
    assert_same_rows(queries.secret_scan(spark, data_dir), secrets)
    expected_pii = [
        (1, 1, 1, 0, 0, sha256_hex(pii_spans), pii_spans),
        (2, 0, 0, 0, 0, sha256_hex(""), ""),
    ]
    assert_same_rows(queries.personal_data(spark, data_dir), expected_pii)


@pytest.mark.parametrize(
    "name",
    ["token_counts", "decontamination", "line_dedup", "secret_scan", "piece_encoding"],
)
def test_plan_has_single_python_eval_and_no_shuffle(spark, planted_dir, capsys, name):
    getattr(queries, name)(spark, planted_dir).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "n_chars" not in plan
    )


def test_cli_runs_query(spark, planted_dir, tmp_path):
    cli.main(["decontamination", planted_dir, "--output", str(tmp_path / "result")])
    assert [
        row["doc_id"]
        for row in pq.read_table(tmp_path / "result").to_pylist()
        if row["contaminated"]
    ] == [203]


def test_held_out_labels_do_not_affect_scores(spark, planted_dir, tmp_path):
    labels = [
        (n, int((n in TOXIC_DOCS) != (zlib.crc32(str(n).encode()) % 5 == 0)))
        for n in CLEAN_DOCS | TOXIC_DOCS
    ]
    flipped_labels_dir = write_dataset(
        tmp_path, (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(), labels
    )
    assert_same_rows(
        queries.toxicity(spark, flipped_labels_dir),
        queries.toxicity(spark, planted_dir),
    )


def test_pipeline_removes_only_duplicate_toxic_and_contaminated_content(
    spark, planted_dir
):
    model = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))
    expected_docs = CLEAN_DOCS | {
        200: INJECTED_DOCS[200],
        201: generate_text(201, 50),
        204: INJECTED_DOCS[204],
    }
    expected = [
        (doc_id, len(text), model.encode(text), True)
        for doc_id, text in expected_docs.items()
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, planted_dir).select(
            "doc_id", "n_chars", "ids", "round_trip"
        ),
        expected,
    )


def test_stages_handle_edge_cases_and_preserve_conflicting_columns(spark, planted_dir):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    row_counts = []
    for stage_name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, planted_dir)
        output_dir = create_temp_dir(spark, stage_name)
        if stage is not corpus_pipeline.encode:
            assert result_df.dtypes == docs_df.dtypes
        result_df.write.mode("append").parquet(output_dir)
        docs_df = spark.read.parquet(output_dir)
        row_counts.append(docs_df.count())
    assert row_counts == [13, 13, 12, 12, 12]
    assert set(
        collect_rows(
            docs_df.select("score", "predicted", "N_Words", "item_ids", "document")
        )
    ) == {("theirs",) * 5}


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_dataset(tmp_path, []))) == []
