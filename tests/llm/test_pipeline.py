"""The corpus pipeline as a whole: what each stage decides shows in the result."""

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    toxic = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").collect()}
    items = [r.text.lower() for r in spark.read.parquet(f"{folder}/benchmark.parquet").where("text is not null").collect()]

    result = corpus_pipeline.run(spark, folder)
    assert set(spark.read.parquet(f"{folder}/documents.parquet").columns) < set(result.columns)
    rows = result.collect()
    kept = {r.doc_id for r in rows}
    texts = [docs[i].text or "" for i in kept]
    assert all(r.text == docs[r.doc_id].text for r in rows)
    assert len(set(texts)) == len(texts)
    assert not [t for t in texts if any(item in t.lower() for item in items)]
    assert len(kept & toxic) <= 0.2 * len(toxic)
    assert {r.shard for r in rows} <= set(range(corpus_pipeline.SHARDS))
    assert len(kept) > len(docs) / 2
