import hashlib
import os
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.odd_rows import DOCUMENTS, documents
from visitledger.llm.token_alignment import Csr, align_tokens

ODD_TEXTS = ["  two  spaces \n\n ends ", " ", "<s> <|endoftext|> <0x41> \x00", "a ▁ b", "ﬁ Ａ é ́e", "the thing, the thing"]
LINE_ENDS = "\n" * 1_100_000


def tokens(text):
    """Ids of both vocabularies, each with where its bytes begin and end."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    encoded = a.encode(" " + text, add_special_tokens=False)
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    spelled = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    if b"".join(p for _, p in spelled) != (" " + text).encode():
        return [], []
    # The byte-level vocabulary writes each byte as one character.
    return spans([(i, len(t)) for i, t in zip(encoded.ids, encoded.tokens)]), spans([(i, len(p)) for i, p in spelled])


def spans(sizes):
    at, found = 0, []
    for i, size in sizes:
        found.append((i, at, at := at + size))
    return found


def aligned(text):
    a, b = tokens(text) if text else ([], [])
    cuts = sorted({end for *_, end in a} & {end for *_, end in b})
    by_group = [([], []) for _ in cuts]
    for side, found in enumerate((a, b)):
        for i, _, end in found:
            by_group[bisect_left(cuts, end)][side].append(i)
    links, first = [], 0
    for i, begin, end in a:
        while b[first][2] <= begin:
            first += 1
        at = first
        while at < len(b) and b[at][1] < end:
            links.append((i, b[at][0]))
            at += 1
    listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in by_group)
    digest = hashlib.sha256(listed.encode()).hexdigest() if a else ""
    return len(a), len(b), len(cuts), links, sum(len(x) * len(y) for x, y in by_group), digest


@pytest.mark.parametrize("hot_pairs", [5, 5000])
def test_links_equal_those_found_token_by_token(spark, hot_pairs):
    rows = [*DOCUMENTS, *[(20 + i, text, None, None) for i, text in enumerate(ODD_TEXTS)]]
    found = align_tokens(documents(spark, rows).repartition(3), hot_pairs=hot_pairs).collect()
    wanted = [(row[0], *aligned(row[1])) for row in rows]
    counts = Counter(pair for row in wanted for pair in set(row[4]))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    expected = [
        (
            doc, a, b, groups, len(links), group_links,
            sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), digest,
        )
        for doc, a, b, groups, links, group_links, digest in wanted
    ]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_a_million_line_ends(spark):
    found = align_tokens(documents(spark, [(1, LINE_ENDS, None, None)])).first()
    a, b = tokens(LINE_ENDS)
    assert (found.n_a, found.n_b) == (len(a), len(b))


def test_product_of_sparse_matrices():
    left = np.array([[1, 0, 1, 0], [0, 0, 0, 0], [0, 1, 1, 1]])
    right = np.array([[0, 1, 0], [1, 0, 0], [0, 1, 1], [0, 0, 0]])
    sparse = lambda m: Csr.of_entries(*np.nonzero(m), len(m))
    product = sparse(left).times(sparse(right))
    rows, columns = np.nonzero(left @ right)
    assert product.rows().tolist() == rows.tolist() and product.columns.tolist() == columns.tolist()


def test_empty_table(spark):
    assert align_tokens(documents(spark).limit(0)).count() == 0
