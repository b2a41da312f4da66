import re

from tests.llm.odd_rows import DOCUMENTS, documents
from visitledger.llm.license_scan import LICENSE_NAMES, scan_licenses

NOTICE = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
program and its documentation files (the "Software"), to deal in the Software without restriction"""
TEXTS = [
    "MIT License; mit-license, MIT licenses. The Mit\n\nLICENSE",
    "GNU General Public License or General, Public: Apache License 2.0",
    "general public public license general public license general public license",
    NOTICE,
    "free of charge to any person",
    "Mİt license and mit licenſe",
    "see the license file for more details now\n" * 8,
    "some words before " * 50 + NOTICE + " and after" * 50,
]


def expected(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places, labels = [], set()
    for phrase, label in LICENSE_NAMES.items():
        parts = phrase.split()
        here = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += here
        labels |= {label} if here else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_names_equal_brute_force_and_texts_are_found(spark):
    rows = [*DOCUMENTS, *[(100 + i, text, "en", "a") for i, text in enumerate(TEXTS)]]
    found = scan_licenses(documents(spark, rows)).collect()
    assert sorted(map(str, [(r[0], *r[1:6]) for r in found])) == sorted(map(str, [(r[0], *expected(r[1])) for r in rows]))
    by_id = {r.doc_id: r for r in found}
    assert by_id[103].labels == "mit" and by_id[103].name_labels == "" and 0.6 <= by_id[103].score < 1
    assert by_id[104].labels == by_id[106].labels == ""
    assert by_id[107].labels == "mit" and by_id[107].score == by_id[103].score
    assert by_id[101].labels == "apache,gpl" and by_id[101].score == 1
    assert scan_licenses(documents(spark).limit(0)).count() == 0
