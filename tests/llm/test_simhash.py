import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.odd_rows import DOCUMENTS, documents
from visitledger.llm.simhash import close_pairs, drop_near_duplicates, near_duplicate_groups, near_duplicates


def fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """Smallest reachable index of each fingerprint, by brute force."""
    label = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_fingerprints_and_groups_equal_brute_force(spark):
    rows = {r[0]: r[1] for r in DOCUMENTS if r[0] is not None}
    ids = sorted(rows)
    prints = [fingerprint(rows[i]) for i in ids]
    label = components(prints, 4)
    wanted = {i: (prints[n], ids[label[n]]) for n, i in enumerate(ids)}
    found = near_duplicates(documents(spark)).collect()
    assert len(found) == len(DOCUMENTS)
    assert {r[0]: (r[1] % 2**64, r[2]) for r in found if r[0] is not None} == wanted


def invented_prints(count=400):
    source = random.Random(3)
    prints = [source.getrandbits(64) for _ in range(count // 4)]
    while len(prints) < count:
        value = source.choice(prints)
        for _ in range(source.randint(0, 6)):
            value ^= 1 << source.randrange(64)
        prints.append(value)
    return prints


@pytest.mark.parametrize("tile_rows", [32768, 20])
def test_all_close_fingerprints_are_linked(spark, tile_rows):
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in invented_prints()})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r[0]: r[1] for r in near_duplicate_groups(frame, 4, tile_rows).collect()}
    label = components([p % 2**64 for p in prints], 4)
    groups = {}
    for print_, group in zip(prints, label):
        groups.setdefault(found.get(print_, print_), set()).add(group)
    assert all(len(g) == 1 for g in groups.values())
    assert len(groups) == len(set(label))


@pytest.mark.parametrize("max_bits", [0, 3, 4, 7])
def test_bit_sliced_comparison_finds_exactly_the_close_pairs(max_bits):
    prints = invented_prints()
    runs = np.repeat([0, 1, 2], [150, 3, len(prints) - 153])
    found = {(int(i), int(j)) for a, b in close_pairs(np.array(prints, dtype=np.uint64), runs, max_bits) for i, j in zip(a, b)}
    wanted = {
        (i, j)
        for i in range(len(prints))
        for j in range(i + 1, len(prints))
        if runs[i] == runs[j] and (prints[i] ^ prints[j]).bit_count() <= max_bits
    }
    assert found == wanted


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # 2 and 3 repeat 1; 5 and 6 have no words, as 4.
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["1", "4", "7", "8", "9", "10", "None"])
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0
