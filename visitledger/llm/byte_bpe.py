"""Byte-level BPE of texts, whatever the length of their words."""

from __future__ import annotations

import json
import os
import re
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

# How the vocabulary's texts are split before byte pairs merge, if each run of white space that goes on
# to a visible character is cut before its last one. Without looking ahead the split is faster.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BEFORE_LAST_SPACE = re.compile(rf"[{WHITE}](?=[{WHITE}][^{WHITE}])")
# Texts with a longer run go to the other encoder: with look-ahead, the faster one failed on a million line ends.
LONG_WORD = 10_000
LONG_RUN = re.compile(rf"(?<!\s)\s{{{LONG_WORD}}}|(?<!\S)\S{{{LONG_WORD}}}")
# Characters of a text whose words are in memory at a time.
PART_CHARS = 1 << 20


@dataclass(frozen=True)
class VocabularyFiles:
    """One vocabulary in two formats, read once and sent to the tasks."""

    ranks: bytes
    tokenizer: bytes

    @staticmethod
    def read(ranks_file: str | None = None) -> VocabularyFiles:
        """A file of tokens and ranks, and the JSON file of the same name beside it.

        By default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
        """
        path = Path(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        return VocabularyFiles(path.read_bytes(), path.with_suffix(".json").read_bytes())

    def special_tokens(self) -> dict[str, int]:
        return {token["content"]: token["id"] for token in json.loads(self.tokenizer)["added_tokens"]}


class TextEncoder:
    """Token ids of texts; those of special tokens are ordinary text."""

    def __init__(self, files: VocabularyFiles):
        self.files = files
        self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, files.ranks.splitlines())}
        self.short = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.long: Tokenizer | None = None

    def encode(self, text: str) -> list[int]:
        if len(text) < LONG_WORD or not LONG_RUN.search(text):
            ids, begin = [], 0
            for space in BEFORE_LAST_SPACE.finditer(text):
                ids += self.short.encode_ordinary(text[begin : space.end()])
                begin = space.end()
            return ids + self.short.encode_ordinary(text[begin:])
        if self.long is None:
            self.long = Tokenizer.from_str(self.files.tokenizer.decode())
            self.long.encode_special_tokens = True
        return self.long.encode(text, add_special_tokens=False).ids


def parts(text: str, word_start: re.Pattern) -> Iterator[str]:
    """A very long text in parts that begin where a word starts."""
    begin = 0
    while len(text) - begin > PART_CHARS and (found := word_start.search(text, begin + PART_CHARS)):
        yield text[begin : found.start()]
        begin = found.start()
    yield text[begin:]
