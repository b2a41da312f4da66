import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.odd_rows import documents

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", STAGES)
def test_every_stage_takes_an_empty_table(spark, name):
    docs = documents(spark).limit(0)
    assert STAGES[name](spark, docs, "").count() == 0


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_filtering_stages_keep_whole_rows(spark, name):
    docs = documents(spark)
    kept = STAGES[name](spark, docs, "")
    assert kept.schema.names == docs.schema.names
    assert kept.exceptAll(docs).count() == 0


def test_texts_without_letters_and_copies_go(spark):
    docs = documents(spark)
    spoken = {r["doc_id"] for r in STAGES["language ID"](spark, docs, "").collect()}
    assert {1, 2, 3} <= spoken and not spoken & {4, 5, 6, 9}
    single = [r["doc_id"] for r in STAGES["SimHash near-dedup"](spark, docs, "").collect()]
    # 1, 2 and 3 differ in case and spaces only; 4, 5 and 6 have no words.
    assert sorted(single, key=str) == [1, 10, 4, 7, 8, 9, None]


def test_the_whole_run_packs_what_the_stages_keep(spark, workdir):
    documents(spark).write.parquet(f"{workdir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, workdir)
    totals = pieces.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n")).collect()
    assert totals and all(r["n"] == r["doc_tokens"] for r in totals)
    assert not {r["doc_id"] for r in totals} & {2, 3, 4, 5, 6, 9}
    ends = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).orderBy("sequence_id").collect()
    assert all(r["n"] == 2048 for r in ends[:-1]) and ends[-1]["n"] <= 2048
