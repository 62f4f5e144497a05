import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.test_toxicity import make_toxic_text, labels
from tests.llm.texts import documents, generate_text
from wardline.sources.scratch import materialize


def write_tables(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    texts = {i: generate_text(i, 150) for i in range(120)}
    dropped_by_stage = {
        "toxicity": {i: make_toxic_text(i) for i in range(200, 230)},
        "language_id": {300: "1234 5678", 301: None},
        "exact_dedup": {400: texts[0], 401: texts[1].replace(" ", "\n")},
        "near_dedup": {500: texts[2] + " kato", 501: texts[3].upper()},
    }
    for stage_texts in dropped_by_stage.values():
        texts |= stage_texts
    docs = documents(spark, [(i, text, "ka", f"s{i % 9}") for i, text in texts.items()])
    labels_df = labels(
        spark, [(i, int(i >= 200)) for i in (*range(100), *range(200, 222))]
    )
    folder = write_tables(tmp_path, documents=docs, labels=labels_df)

    for name, stage in corpus_pipeline.STAGES[:-1]:
        expected = docs.filter(~docs.doc_id.isin(*dropped_by_stage[name]))
        docs = materialize(stage(spark, docs, folder), name)
        assert_same_rows(docs, expected)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert sorted(piece.doc_id for piece in packed_df.collect()) == list(range(120))


def test_edge_case_rows(spark, odd_documents, tmp_path):
    labels_df = labels(spark, [(None, 1), (6, None), (7, 0), (7, 0)])
    folder = write_tables(tmp_path, documents=odd_documents, labels=labels_df)
    pieces_df = corpus_pipeline.run(spark, folder)
    doc_ids_df = pieces_df.filter(
        "doc_offset = 0 AND nvl(doc_id, 0) NOT IN (-8, 9)"
    ).select("doc_id")
    assert_same_rows(doc_ids_df, [(None,), (5,), (6,), (7,), (7,), (2**62,)])


def test_empty_tables(spark, no_documents, tmp_path):
    folder = write_tables(tmp_path, documents=no_documents, labels=labels(spark, []))
    assert corpus_pipeline.run(spark, folder).collect() == []
