import math
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.odd_rows import DOCUMENTS, documents
from visitledger.llm import language_model
from visitledger.llm.language_model import score_documents


def expected(backoff, min_count):
    texts = [(r[0], (r[1] or "").lower().split()) for r in DOCUMENTS]
    words = Counter(w for _, text in texts for w in text)
    pairs = Counter(p for _, text in texts for p in zip(text, text[1:]))

    def score(before, word):
        if pairs[before, word] >= min_count:
            return pairs[before, word] / words[before]
        return (backoff if before else 1) * words[word] / words.total()

    for doc_id, text in texts:
        yield doc_id, len(text), sum(math.log(score(*p)) for p in zip([None, *text], text))


@pytest.mark.parametrize("frequent", [0, 20, 500_000])
def test_equals_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "MAX_FREQUENT", frequent)
    found = sorted(score_documents(documents(spark), min_count=3).collect(), key=lambda r: str(r[:2]))
    for row, wanted in zip(found, sorted(expected(0.4, 3), key=lambda r: str(r[:2])), strict=True):
        assert tuple(row[:2]) == wanted[:2]
        assert row.log_score == pytest.approx(wanted[2])
        assert row.mean_log_score == (pytest.approx(wanted[2] / wanted[1]) if wanted[1] else None)


def test_the_order_of_words_counts(spark):
    text = "we walked along the river until the old bridge came into view"
    shuffled = "river the view until we old into along came the bridge walked"
    rows = [*[(i, text, "en", "a") for i in range(9)], (9, shuffled, "en", "a")]
    found = {r.doc_id: r.mean_log_score for r in score_documents(documents(spark, rows)).collect()}
    assert found[0] > found[9] + 1


def test_empty_table(spark):
    assert score_documents(documents(spark).limit(0)).count() == 0


def test_memory_does_not_grow_with_the_vocabulary():
    def batches(count):
        for b in range(count):
            texts = [" ".join(f"word{b}x{d}x{w}" for w in range(100)) for d in range(100)]
            yield pa.RecordBatch.from_pydict({"text": texts})

    def peak(count):
        tracemalloc.start()
        try:
            for _ in language_model._count_grams(batches(count)):
                pass
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(12) < 1.5 * peak(2)
