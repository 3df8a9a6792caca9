"""Stages of the corpus pipeline. All texts are made up."""

import corpus_pipeline
from tests.llm.test_documents import COLUMNS, ODD, _sentences


def test_documents_without_labels_are_kept(spark, scratch):
    docs = spark.createDataFrame([(i, f"text number {i}", None) for i in range(5)], "doc_id long, text string, n_chars long")
    for name, rows in {"none": [], "others": [(99, 1)], "null": [(1, None)]}.items():
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{scratch}/{name}/labels.parquet")
        assert corpus_pipeline.keep_good(spark, docs, f"{scratch}/{name}").count() == 5


def test_all_stages_on_odd_rows(spark, scratch):
    good = [(i, _sentences(i, 12), "en", "ab"[i % 2], None) for i in range(100, 200)]
    bad = [(i, _sentences(i, 12).upper().replace(" ", " ### "), "en", "a", None) for i in range(200, 300)]
    copies = [(i + 300, *row) for i, (_, *row) in enumerate(good[:20])]
    clashing = "size source_size target copies _copy score predicted fingerprint component_id row".split()
    docs = spark.createDataFrame(ODD + good + bad + copies, COLUMNS)
    for name in clashing:
        docs = docs.withColumn(name, docs.doc_id)
    docs.write.parquet(f"{scratch}/odd/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(100, 300)] + [(None, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/odd/labels.parquet")
    got = corpus_pipeline.run(spark, f"{scratch}/odd")
    assert set(docs.columns) <= set(got.columns)
    rows = got.collect()
    ids = {r.doc_id for r in rows}
    assert not ids & set(range(200, 300)) and not ids & set(range(300, 320))
    assert len(ids & set(range(100, 200))) > 50
    assert all(r[name] == r.doc_id for r in rows for name in clashing)
    assert all(len(r.token_ids) > 0 for r in rows)
