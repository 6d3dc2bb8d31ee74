"""The corpus pipeline on the smallest tables."""

from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm.packing import default_tokenizer
from quarry.sources import scan_table


def test_every_stage_keeps_the_columns_and_the_result_is_packed(spark, small):
    docs = scan_table(spark, small, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(
            stage(spark, docs, small).collect(), docs.schema)
        assert docs.columns == columns, name
    assert 0 < docs.count() < before
    packed = corpus_pipeline.run(spark, small)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    exact = Tokenizer.from_file(default_tokenizer())
    pieces = packed.orderBy("start").toPandas().groupby("doc_id").ids
    for doc in docs.limit(20).collect():
        ids = [i for part in pieces.get_group(doc.doc_id) for i in part]
        assert ids == [*exact.encode(doc.text, add_special_tokens=False).ids, 1]
