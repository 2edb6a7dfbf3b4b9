"""The corpus pipeline on small tables."""

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, docs, tiny):
    own = {"score": "0.5D", "lang_pred": "'kept'", "n_words": "-1", "N_removed": "-2L", "base_spans": "'b'", "spans": "'s'", "text_hash": "7"}
    table = docs.selectExpr("doc_id", "text", "lang", *[f"{value} as {name}" for name, value in own.items()])
    values = tuple(table.drop("doc_id", "text", "lang").first())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table, tiny)
        assert out.columns == table.columns
        rows = out.collect()
        assert {3, 6} <= {r.doc_id for r in rows}
        assert {tuple(r)[3:] for r in rows} == {values}


def test_stages_pass_an_empty_table_on(spark, no_docs, tiny):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, tiny).count() == 0


def test_pipeline_packs_a_folder_of_tables(spark, tiny):
    packed = corpus_pipeline.run(spark, tiny)
    assert packed.count() > 0 and packed.where("offset < 0 or octet_length(ids) > 4 * 2048").count() == 0
