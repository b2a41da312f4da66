import random
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import documents
from visitledger.llm.language_id import UNKNOWN, identify, keep_identified, train


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


def test_held_out_accuracy(labelled):
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    models = train(labelled.where(~held_out))
    tested = identify(labelled.where(held_out), models).join(labelled, "doc_id")
    right, rejected, total = tested.agg(
        F.count_if(F.col("lang") == F.col("lang_pred")), F.count_if("rejected"), F.count("*")
    ).first()
    assert right > 0.97 * total
    assert rejected <= 0.01 * total


def test_odd_texts(spark, labelled):
    models = train(labelled)
    docs = documents(spark)
    found = {r.doc_id: r for r in identify(docs, models).collect()}
    assert {i for i, r in found.items() if r.lang_pred == UNKNOWN} == {4, 5, 6, 9}
    assert all(0 <= r.score <= 1 for r in found.values())
    foreign = documents(spark, [(1, "съешь же ещё этих мягких французских булок да выпей чаю", None, "a")])
    assert identify(foreign, models).first().rejected
    kept = keep_identified(docs.union(foreign), models)
    assert kept.columns == docs.columns
    assert not {4, 5, 6, 9} & {r.doc_id for r in kept.collect()}


def test_without_labels_or_rows(spark):
    docs = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    assert train(docs) is None
    assert {r.lang_pred for r in identify(docs, None).collect()} == {UNKNOWN}
    assert identify(docs.limit(0), None).count() == keep_identified(docs, None).count() == 0


def test_a_rare_language_lets_no_junk_through(spark, labelled):
    common = labelled.where("lang != 'de'")
    rare = labelled.where("lang = 'de'").orderBy("doc_id").limit(40)
    models = train(common.union(rare))
    # Random letters, made up for the test.
    letters = random.Random(5)
    junk = [" ".join("".join(letters.choices(string.ascii_lowercase, k=7)) for _ in range(50)) for _ in range(60)]
    found = identify(documents(spark, [(i, text, None, "a") for i, text in enumerate(junk)]), models)
    assert found.where("rejected").count() >= 57
    unseen = labelled.where("lang = 'de'").join(rare, "doc_id", "left_anti")
    assert identify(unseen, models).where("rejected").count() <= 0.05 * unseen.count()
