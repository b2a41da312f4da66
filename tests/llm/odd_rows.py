"""Documents invented for the tests, with the oddities that real tables have."""

LONG = " ".join(f"w{i % 977}" for i in range(30_000))
DOCUMENTS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "a"),
    (2, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "a"),
    (3, "the QUICK brown fox\tjumps  over the lazy dog\nnear the river bank today", "en", "b"),
    (3, "the QUICK brown fox\tjumps  over the lazy dog\nnear the river bank today", "en", "b"),
    (4, None, "en", None),
    (5, "", None, "a"),
    (6, "  \n ", "de", "a"),
    (7, "Ünïcode wörds É é   and 漢字 text 😀 mix", "de", "c"),
    (8, LONG, "en", "a"),
    (9, "1234 5678 -- !!", "en", "a"),
    (None, "A text without an id, under the MIT license.", "en", "a"),
    (10, "x" * 5000, None, "a"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


def documents(spark, rows=DOCUMENTS):
    """The rows, beside extra columns whose names an operator might use itself."""
    extra = "id, row, words, word, n, fingerprint, component_id, score, part, place, _text, _kept, topic"
    frame = spark.createDataFrame(rows, SCHEMA)
    return frame.selectExpr("*", *[f"'extra' as {name}" for name in extra.split(", ")])
