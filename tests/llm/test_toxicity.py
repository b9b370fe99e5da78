"""Tests for the toxicity classifier. The insults are made-up words inserted into synthetic text."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from cartlake.llm import queries
from cartlake.llm.toxicity import score_toxicity, train_toxicity
from tests.comparison import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

INSULTS = ["zorble", "quaffnik", "blërt"]


def example(doc_id: int) -> str:
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 80, vocabulary=600).split()
    for _ in range(3 if doc_id % 5 == 0 else 0):
        words.insert(rng.randrange(80), rng.choice(INSULTS))
    return " ".join(words)


def create_labels_df(spark, rows):
    columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(2)]
    return spark.createDataFrame(pa.table(columns, names=["doc_id", "toxic"]))


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [(doc_id, f"bystander {example(0)}") for doc_id in range(300, 400)]
    docs_df = documents(
        spark,
        [
            *((doc_id, example(doc_id)) for doc_id in range(300)),
            *duplicates,
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(400)]
    return train_toxicity(
        docs_df,
        create_labels_df(
            spark, [*labels, (5, 0), (None, 1), (7, None), (901, 0), (904, 0), (999, 1)]
        ),
    )


def scores(spark, model, rows) -> list[tuple]:
    scored_df = score_toxicity(documents(spark, rows), model)
    return collect_rows(
        scored_df.select("doc_id", "text", "score", "predicted", "toxic_passages")
    )


def test_classifies_unseen_documents_without_bias_from_training_duplicates(
    spark, model
):
    rows = [
        *((doc_id, example(doc_id)) for doc_id in range(1000, 1200)),
        (1201, f"bystander {generate_text(1, 30, 600)}"),
    ]
    assert all(
        predicted == (doc_id % 5 == 0)
        for doc_id, _, _, predicted, _ in scores(spark, model, rows)
    )


def test_detects_all_toxic_passages_in_long_text(spark, model):
    passages = ["Zorble, you «BLËRT»\N{EM DASH}quaffnik", "zorble " * 3 + "blërt"]
    text = f"{generate_text(1, 50_000, 600)} {passages[0]}! {generate_text(2, 50_000, 600)} {passages[1]}"
    [(_, _, _, predicted, spans)] = scores(spark, model, [(1, text)])
    assert (
        predicted == 1
        and [text[span["start"] : span["end"]] for span in spans] == passages
    )


def test_generalizes_to_unseen_inflections_only_when_trained_on_multiple_forms(
    spark, model
):
    def make_inflected_text(doc_id: int) -> str:
        return (
            example(doc_id)
            .replace("zorble", f"zörble{doc_id}")
            .replace("blërt", f"zörbling{doc_id}")
        )

    docs_df = documents(
        spark, [(doc_id, make_inflected_text(doc_id)) for doc_id in range(300)]
    )
    inflected_model = train_toxicity(
        docs_df,
        create_labels_df(
            spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
        ),
    )
    assert [
        row[3]
        for row in scores(
            spark,
            inflected_model,
            [(1, f"Zörbled zörblers {generate_text(1, 80, 600)}")],
        )
    ] == [1]
    assert [
        row[3]
        for row in scores(
            spark, model, [(1, f"quaffed quaffing quaffs {generate_text(1, 80, 600)}")]
        )
    ] == [0]


def test_edge_case_rows_score_low_and_score_depends_only_on_text(spark, model):
    scored = scores(
        spark, model, [*EDGE_CASE_ROWS, (1, example(5)), (None, example(5))]
    )
    assert len(scored) == len(EDGE_CASE_ROWS) + 2
    assert all(
        0 < score < 1 and predicted == (text == example(5))
        for _, text, score, predicted, _ in scored
    )
    assert len({row[1:3] for row in scored}) == len({row[1] for row in scored})
    assert scores(spark, model, []) == []


def test_scoring_tolerates_invalid_utf8(spark, model):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.sql(
        "SELECT concat(CAST(X'FFC3' AS string), ' zorble zorble') AS text"
    )
    assert collect_rows(score_toxicity(docs_df, model).select("predicted")) == [(1,)]


@pytest.mark.parametrize("labels", [[], [(0, 1), (5, 1)]])
def test_predicts_non_toxic_when_training_data_is_missing_a_class(spark, labels):
    rows = [(doc_id, example(doc_id)) for doc_id, _ in labels]
    untrained_model = train_toxicity(
        documents(spark, rows), create_labels_df(spark, labels)
    )
    assert [
        row[3:] for row in scores(spark, untrained_model, [(0, example(0)), (1, None)])
    ] == [(0, [])] * 2


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(
    spark, large_sample_dir
):
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    predictions_df = (
        queries.toxicity(spark, large_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        collect_rows(predictions_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01
