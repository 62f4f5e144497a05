import random

import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wardline.llm import queries
from wardline.llm.toxicity import drop_toxic, fit_toxicity_tagger, score_toxicity

# Made-up insults.
TOXIC_WORDS = ["grobnik", "zzarfel", "plunx"]


def make_toxic_text(seed, num_words=90):
    rng = random.Random(seed)
    tokens = generate_text(seed, num_words).split()
    for _ in range(2 + num_words // 60):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


def labels(spark, rows, extra_ddl=""):
    return spark.createDataFrame(rows, f"doc_id long, toxic int{extra_ddl}")


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (i, make_toxic_text(i) if i % 5 == 0 else generate_text(i, 90))
        for i in range(300)
    ]
    # Duplicates of a toxic text must not cause its harmless words to be learned as toxic.
    rows += [
        (i, f"{make_toxic_text('copied')} harmless teapot") for i in range(300, 600, 5)
    ]
    label_rows = [(i, int(i % 5 == 0)) for i, _ in rows]
    label_rows += [(None, 1), (1, None), (2, 7), (999, 1), (3, 0)]
    return fit_toxicity_tagger(
        documents(spark, rows), with_conflicting_columns(labels(spark, label_rows))
    )


def test_learns_toxic_spans_from_document_labels(spark, tagger):
    toxic_text = f"😀 {generate_text('a', 20)} GROBNIK, {generate_text('b', 20)} plunx!"
    rows = [
        (1, toxic_text),
        (2, generate_text("c", 50)),
        (3, f"harmless teapot {generate_text('d', 9)} harmless teapot"),
    ]
    results = sorted(score_toxicity(documents(spark, rows), tagger).collect())
    assert [row.predicted for row in results] == [1, 0, 0]
    assert [toxic_text[start:end] for start, end, _ in results[0].spans] == [
        "GROBNIK",
        "plunx",
    ]
    assert results[1].spans == results[2].spans == []


def test_long_text_is_not_truncated(spark, tagger):
    text = f"{generate_text('long', 50_000)} zzarfel"
    result = score_toxicity(documents(spark, [(1, text)]), tagger).first()
    assert [(start, end) for start, end, _ in result.spans] == [
        (len(text) - 7, len(text))
    ]


def test_learns_phrases_from_annotated_spans(spark):
    phrase = "utter soggy turnip"
    rows = [
        (i, f"{generate_text(i, 20)} {phrase * (i % 2)} {generate_text(-i, 20)}")
        for i in range(60)
    ]
    spans = {
        i: [(offset := text.find(phrase), offset + len(phrase))]
        for i, text in rows
        if i % 2
    }
    span_labels = [(i, i % 2, spans.get(i)) for i, _ in rows]
    span_labels = labels(
        spark, span_labels, ", marked array<struct<start: int, end: int>>"
    )
    model = fit_toxicity_tagger(
        documents(spark, rows), span_labels, spans_column="marked"
    )
    text = f"{generate_text('new', 10)} {phrase} {generate_text('end', 10)}"
    result = score_toxicity(documents(spark, [(1, text)]), model).first()
    assert result.predicted == 1
    assert [text[start:end] for start, end, _ in result.spans] == [phrase]


def test_edge_case_rows(odd_documents, tagger):
    results = score_toxicity(odd_documents, tagger).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.5 for row in results)
    assert all(row.score == 0 for row in results if row.doc_id in (1, 2, 3, 4))
    filtered_df = drop_toxic(odd_documents, tagger)
    assert (filtered_df.columns, filtered_df.count()) == (
        odd_documents.columns,
        len(EDGE_CASE_ROWS),
    )


@pytest.mark.parametrize("marks", [[], [(6, 0), (7, 0)], [(1, 1), (4, 1), (6, 0)]])
def test_drops_no_rows_when_trained_without_toxic_words(spark, odd_documents, marks):
    model = fit_toxicity_tagger(odd_documents, labels(spark, marks))
    assert drop_toxic(odd_documents, model).count() == len(EDGE_CASE_ROWS)


def test_empty_table(spark, no_documents):
    model = fit_toxicity_tagger(no_documents, labels(spark, [(1, 1)]))
    assert score_toxicity(no_documents, model).collect() == []


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labeled_df = scores_df.join(queries.read_table(spark, folder, "labels"), "doc_id")
    precision, recall = labeled_df.selectExpr(
        "sum(predicted * toxic) / sum(predicted)", "sum(predicted * toxic) / sum(toxic)"
    ).first()
    assert precision > 0.95 and recall > 0.9
