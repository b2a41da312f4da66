import os
import random
import re
from types import SimpleNamespace

import numpy as np
from tokenizers import Tokenizer

from tests.llm.odd_rows import DOCUMENTS, documents
from visitledger.llm.byte_bpe import TextEncoder, VocabularyFiles
from visitledger.llm.packing import _document_ids, pack_documents

SPACES = "a  b   c \n d\t e   f  \n\n g's  I'll <|endoftext|> 12 3  "


def test_pieces_restore_every_document_and_fill_every_sequence(spark):
    rows = [*DOCUMENTS, (11, SPACES, "en", "a"), (12, "tail ", "en", "a"), (13, " head", "en", "a"), (14, "a <|endoftext|> b<|endoftext|><|endoftext|>", "en", "a")]
    pieces = pack_documents(documents(spark, rows).repartition(3), sequence_tokens=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    stream = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    at = 0
    for piece in stream:
        assert (piece.sequence_id, piece.offset) == divmod(at, 256)
        assert len(piece.token_ids) == 4 * piece.length
        at += piece.length
    found, ids = [], []
    for piece in stream:
        assert piece.start == len(ids)
        ids += np.frombuffer(piece.token_ids, dtype="<u4").tolist()
        if len(ids) == piece.doc_tokens:
            found.append((piece.doc_id, ids))
            ids = []
    wanted = [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in rows]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_a_million_line_ends_and_a_text_in_parts(spark):
    texts = ["\n" * 1_100_000, "a  long   text, in words " * 50_000]
    found = pack_documents(documents(spark, [(i, text, "en", "a") for i, text in enumerate(texts)]), sequence_tokens=10**9)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for piece in found.collect():
        wanted = tokenizer.encode(texts[piece.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(piece.token_ids, dtype="<u4").tolist() == [*wanted, 1]


def test_a_text_of_many_words_is_encoded_in_one_call():
    encoder, calls = TextEncoder(VocabularyFiles.read()), []
    encode = encoder.short.encode_ordinary
    encoder.short = SimpleNamespace(encode_ordinary=lambda text: calls.append(text) or encode(text))
    text = " ".join(f"word{i}," for i in range(5000))
    assert _document_ids(text, encoder, {}, re.compile("((?!))")) == encode(text)
    assert calls == [text]


def test_white_space_is_split_as_the_vocabulary_does():
    encoder = TextEncoder(VocabularyFiles.read())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    chance = random.Random(5)
    for _ in range(3000):
        text = "".join(chance.choices([" ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\u200b", "a", "7", "'s", "."], k=12))
        assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table(spark):
    assert pack_documents(documents(spark).limit(0)).count() == 0
