"""The stages from raw documents to a mixture."""

import corpus_pipeline


def test_stages_run_from_any_point_and_keep_extra_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = docs.selectExpr("*", "doc_id as toxic", "doc_id as _lines", "doc_id as _kept", "doc_id as _id")
    left = odd
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = corpus_pipeline.staged(stage(spark, left, small_dir), name)
        assert left.columns == odd.columns and left.filter("_kept <> doc_id or toxic <> doc_id").isEmpty()
    found = corpus_pipeline.run(spark, small_dir, "decontamination", left).collect()
    ids = {r.doc_id for r in left.collect()}
    assert found and {r.doc_id for r in found} < ids < {r.doc_id for r in docs.collect()}
    assert {r.doc_id: r.taken for r in corpus_pipeline.run(spark, small_dir).collect()} == {r.doc_id: r.taken for r in found}
