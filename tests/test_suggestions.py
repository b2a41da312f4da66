from visitledger.operators.suggestions import suggest_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


NAMES = ["Saúde Total", "Vida Plena", "Bem", "Amil", "Amel", "Q", "Grupo Médico do Norte", " Vida Plena "]
SPELLINGS = [
    "saude total", "VIDA PLENA", "Vida Plena", "vida  plena", "vdia plena", "bme", "xyz", "A", "Q", "é", "Amxl",
    "Medico Norte", "covered", "twice", "NA", "N/A", "", "  ", None, " xyz ", "xyz", "um nome muito mais comprido que os outros",
]


def test_closest_names_equal_those_of_all_pairs(spark):
    entries = [(f"old {i}", name) for i, name in enumerate(NAMES)]
    entries += [("COVERED", "Bem"), ("twice", "Bem"), ("Twice", "Amil"), ("no name", None), (None, "Amil"), ("x", "NA")]
    mapping = spark.createDataFrame(entries, "De string, Para string")
    found = suggest_names(spark.createDataFrame([(s,) for s in SPELLINGS], "o string"), mapping, "o").collect()
    names = {name.strip() for name in NAMES}
    expected = set()
    for text in {s.strip() for s in SPELLINGS if s} - names - {"", "NA", "N/A", "covered", "twice"}:
        distances = {name: edits(text.lower(), name.lower()) for name in names}
        rows = sum(1 for s in SPELLINGS if s and s.strip() == text)
        expected |= {(text, n, d, rows) for n, d in distances.items() if d == min(distances.values())}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_without_names_there_are_no_suggestions(spark):
    mapping = spark.createDataFrame([], "De string, Para string")
    assert suggest_names(spark.createDataFrame([("a",)], "o string"), mapping, "o").count() == 0
