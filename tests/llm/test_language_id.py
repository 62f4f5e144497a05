import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from wardline.llm import queries
from wardline.llm.language_id import (
    fit_language_tagger,
    identify_languages,
    filter_by_language,
)
from wardline.llm.sampling import SampleLimits, sample_per_label

LABELLED_DOCS = [
    (i, generate_text(i, 80, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 20)
]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_language_tagger(documents(spark, LABELLED_DOCS))


def test_segments_code_switched_text_at_language_boundaries(spark, tagger):
    segment_specs = [(9, "ka"), (30, "ol"), (6, "ру"), (5, "ka")]
    segments = [
        (generate_text("new", n_words, lang), lang) for n_words, lang in segment_specs
    ]
    text = ". ".join(segment for segment, _ in segments)
    prediction = identify_languages(documents(spark, [(1, text)]), tagger).first()
    assert [
        (text[start:end], lang) for start, end, lang in prediction.spans
    ] == segments
    assert (prediction.lang_pred, prediction.score) == (
        "ol",
        pytest.approx(0.6, abs=0.03),
    )


def test_keeps_mixed_language_text_unless_languages_are_restricted(spark, tagger):
    mixed_text = " ".join(
        generate_text("new", 20 + (lang == "ol"), lang) for lang in SYLLABLES
    )
    docs = documents(
        spark, [(1, mixed_text), (2, generate_text("new", 20, "ka")), (3, "42")]
    )
    assert_same_rows(filter_by_language(docs, tagger).select("doc_id"), [(1,), (2,)])
    assert_same_rows(filter_by_language(docs, tagger, ["ka"]).select("doc_id"), [(2,)])


def test_transitions_are_learned(tagger):
    assert (tagger.crf.transition.argmax(axis=1) == range(3)).all()


def test_edge_case_rows(odd_documents, tagger):
    predictions = identify_languages(odd_documents, tagger).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert sorted(row.doc_id for row in predictions if row.lang_pred == "und") == [
        1,
        2,
        3,
        4,
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )
    assert [(r.lang_pred, r.n_words) for r in predictions if r.doc_id == 2**62] == [
        ("ka", 60_000)
    ]
    filtered_df = filter_by_language(odd_documents, tagger)
    assert filtered_df.columns == odd_documents.columns
    assert filtered_df.where("doc_id BETWEEN 1 AND 7").count() == 5
    assert fit_language_tagger(odd_documents).languages == tuple(SYLLABLES)


def test_untrained_tagger_drops_only_texts_without_words(odd_documents, no_documents):
    untrained_tagger = fit_language_tagger(no_documents)
    predictions_df = (
        identify_languages(odd_documents, untrained_tagger)
        .select("lang_pred", "score")
        .distinct()
    )
    assert_same_rows(predictions_df, [("und", 0.0)])
    assert (
        filter_by_language(odd_documents, untrained_tagger).count()
        == len(EDGE_CASE_ROWS) - 4
    )
    assert identify_languages(no_documents, untrained_tagger).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    def draw_sample(num_partitions, limits=SampleLimits(rows=8, chars=2500)):
        docs = documents(spark, LABELLED_DOCS, num_partitions)
        return sample_per_label(
            docs.selectExpr("doc_id AS id", "text", "lang AS label"), limits
        )

    sample = draw_sample(1)
    assert sample == draw_sample(5)
    chars_per_label = sample.to_pandas().groupby("label").text.sum().str.len()
    assert len(chars_per_label) == 3 and chars_per_label.max() <= 2500
    with pytest.raises(ValueError, match="more than 2 labels"):
        draw_sample(1, SampleLimits(8, 2500, labels=2))


def test_query_is_accurate_and_ignores_held_out_labels(spark, sample_folder, tmp_path):
    docs = queries.read_table(spark, sample_folder, "documents")
    predictions_df = queries.document_languages(spark, sample_folder).drop("spans")
    joined_df = predictions_df.join(docs, "doc_id")
    assert (
        joined_df.where("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        > 0.98
    )

    relabelled_df = joined_df.withColumn("lang", F.expr("if(held_out, 'xx', lang)"))
    relabelled_df.select(docs.columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        queries.document_languages(spark, str(tmp_path)).drop("spans"), predictions_df
    )
