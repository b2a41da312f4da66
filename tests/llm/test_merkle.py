import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import DOCUMENTS, documents
from visitledger.llm.merkle import build_manifest, prove

COLUMNS = ["doc_id", "source", "lang", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(hashes):
    found = [hashes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i : i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def expected(rows, change):
    """Every row's proof, from lists in memory. Rows are (doc_id, source, lang, text)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [levels([leaf(row) for row in groups[name]]) for name in names]
    top = levels([tree[-1][0] for tree in trees])
    found = []
    for number, (name, tree) in enumerate(zip(names, trees)):
        for place, row in enumerate(groups[name]):
            folded, beside = leaf(change(row)), ""
            for level, at in [(lv, place // 16**i) for i, lv in enumerate(tree[:-1])] + [
                (lv, number // 16**i) for i, lv in enumerate(top[:-1])
            ]:
                run, slot = level[at // 16 * 16 : at // 16 * 16 + 16], at % 16
                beside += "".join(run[:slot] + run[slot + 1 :])
                folded = sha("".join(run[:slot] + [folded] + run[slot + 1 :]))
            root = top[-1][0]
            found.append((row[0], leaf(row), tree[-1][0], root, sha(beside), folded, folded == root))
    return sorted(found, key=str)


MANY = [(i, f"text {i}", "en", "big" if i % 3 else f"source {i % 60}") for i in range(900)]


@pytest.mark.parametrize(
    "rows",
    [DOCUMENTS, MANY, MANY[:40], [(1, "alone", None, None)], [(i, "one group", "en", "a") for i in range(20)]],
    ids=["odd rows", "many levels", "small groups", "one row", "one group"],
)
def test_proofs_equal_those_built_in_memory(spark, rows):
    claimed = {"text": F.when(F.col("doc_id") % 4 == 1, F.concat("text", F.lit("!"))).otherwise(F.col("text"))}

    def change(row):
        tampered = row[3] is not None and row[0] is not None and row[0] % 4 == 1
        return (*row[:3], row[3] + "!") if tampered else row

    found = prove(build_manifest(documents(spark, rows).repartition(5), COLUMNS, claimed)).collect()
    assert sorted(map(tuple, found), key=str) == expected([(r[0], r[3], r[2], r[1]) for r in rows], change)


def test_empty_table(spark):
    manifest = build_manifest(documents(spark).limit(0), COLUMNS)
    assert manifest.root is None
    assert prove(manifest).count() == 0
