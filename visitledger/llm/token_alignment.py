"""Align the tokens of two vocabularies over the same texts.

Both vocabularies cut a text into tokens of whole bytes. Tokens are linked
where their bytes overlap, which tells how one vocabulary spells the other's
tokens, for instance to move embeddings or scores from one model to another.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.llm.byte_bpe import VocabularyFiles, TextEncoder
from visitledger.session import materialize

# Neither vocabulary has a token that goes on past a visible character into a space.
WORD_START = re.compile(r"(?<=\S)(?= )")
SPACE = "▁"
BATCH_DOCS = 100
# A task forgets its words when they have this many characters together.
CACHED_CHARS = 2_000_000
# The most frequent pairs make up most links. They are counted where the documents lie, all others by a join.
HOT_PAIRS = 2**12

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]


@dataclass(frozen=True)
class Csr:
    """A sparse matrix by rows: row i has ``columns[begins[i]:begins[i + 1]]``."""

    begins: np.ndarray
    columns: np.ndarray

    @staticmethod
    def of_entries(rows: np.ndarray, columns: np.ndarray, height: int) -> Csr:
        """From entries that are sorted by row."""
        return Csr(np.searchsorted(rows, np.arange(height + 1)), columns)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.begins) - 1), np.diff(self.begins))

    def times(self, other: Csr) -> Csr:
        """The places where the product is not zero, row by row after Gustavson.

        Row i is the union of those rows of ``other`` that row i names.
        """
        taken, owner = pick(other.begins, other.columns, self.columns)
        width = int(other.columns.max(initial=0)) + 1
        entries = np.unique(self.rows()[owner] * width + taken)
        return Csr.of_entries(entries // width, entries % width, len(self.begins) - 1)


def pick(begins: np.ndarray, values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of some rows one after another, and which of ``rows`` each is from."""
    sizes = begins[rows + 1] - begins[rows]
    owner = np.repeat(np.arange(len(rows)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return values[begins[rows][owner] + within], owner


def align_tokens(
    docs: DataFrame,
    ranks_file: str | None = None,
    pieces_file: str | None = None,
    hot_pairs: int = HOT_PAIRS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Links between the tokens of a byte-level BPE (A) and a sentence-piece model (B).

    Returns one row per document: the id; ``n_a`` and ``n_b`` tokens;
    ``n_groups``, the shortest runs of bytes that both cut out; ``n_links``,
    pairs of an A and a B token that share bytes; ``n_group_links``, pairs that
    share a group; ``groups_sha256`` of the ids by group, as in ``1,2|7;3|8,9``.
    Two columns compare the links with the whole table, where a pair of ids
    counts once for each document that links it: ``count_sum`` adds up the
    counts, ``n_best`` is how many links have the highest count of their A id.

    Texts are encoded with a space before them. Null and empty texts, and those
    that B does not restore byte by byte, have no tokens: all numbers are 0 and
    the digest is ''. Repeated rows are documents of their own. An empty table
    gives no rows; other columns are ignored.

    By default the files are ``byte_bpe_50k.tiktoken`` (with its JSON file) and
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    pieces_file = pieces_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    model = Path(pieces_file).read_bytes()
    width = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    aligned = materialize(
        source.mapInArrow(
            _align(VocabularyFiles.read(ranks_file), model),
            f"id {id_type}, row long, {', '.join(f'{c} long' for c in COLUMNS)}, groups_sha256 string,"
            " pairs array<long>, times array<int>",
        ),
        "aligned",
    )
    counts = materialize(
        aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs"
    )
    highest = counts.groupBy(F.floor(F.col("pair") / width).alias("a")).agg(F.max("n").alias("highest"))
    rated = counts.join(highest, F.floor(F.col("pair") / width) == F.col("a")).select(
        "pair", "n", (F.col("n") == F.col("highest")).cast("int").alias("best")
    )
    rated = materialize(rated, "rated-pairs")
    hot = F.broadcast(rated.orderBy(F.desc("n"), "pair").limit(hot_pairs))

    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    sums = [F.sum(F.col("times") * F.col(of)).alias(name) for of, name in (("best", "n_best"), ("n", "count_sum"))]
    near = links.join(hot, "pair").groupBy("row").agg(*sums)
    far = links.join(hot, "pair", "left_anti").join(rated, "pair").groupBy("row").agg(*sums)
    both = near.union(far).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(both, "row", "left").select(
        F.col("id").alias(id_column),
        *COLUMNS,
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )


class _Words:
    """The alignment of single words, which a document's words then add up to."""

    def __init__(self, files: VocabularyFiles, model: bytes):
        self.a = TextEncoder(files)
        self.a_bytes = np.zeros(max(self.a.ranks.values()) + 1, dtype=np.int64)
        for token, rank in self.a.ranks.items():
            self.a_bytes[rank] = len(token)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.b.get_piece_size())
        # Single bytes are written as in <0x0A>.
        self.b_tokens = [
            bytes([int(self.b.id_to_piece(i)[1:-1], 16)])
            if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace(SPACE, " ").encode()
            for i in ids
        ]
        self.b_bytes = np.array([len(token) for token in self.b_tokens])
        self.space = self.b.piece_to_id(SPACE)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.texts: list[str] = []
        self.numbers = np.zeros((0, len(COLUMNS)), dtype=np.int64)
        self.restored = np.zeros(0, dtype=bool)
        self.begins = np.zeros(1, dtype=np.int64)
        self.pairs = np.zeros(0, dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        """Align new words, all in one pair of matrices, as no token spans two."""
        a_ids = [self.a.encode(word) for word in words]
        # The model adds the space that each word begins with; of a lone space it would make nothing.
        b_ids = self.b.encode([word[1:] for word in words], num_threads=1)
        b_ids = [ids or [self.space] for ids in b_ids]
        restored = [b"".join([self.b_tokens[i] for i in ids]) == word.encode() for ids, word in zip(b_ids, words)]
        a_ids = [ids if ok else [] for ids, ok in zip(a_ids, restored)]
        b_ids = [ids if ok else [] for ids, ok in zip(b_ids, restored)]
        a, b = (np.array([i for ids in side for i in ids], dtype=np.int64) for side in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        size = int(a_ends[-1]) if len(a) else 0

        a_by_byte = Csr(np.concatenate([[0], a_ends]), np.arange(size))
        byte_by_b = Csr(np.arange(size + 1), np.repeat(np.arange(len(b)), self.b_bytes[b]))
        links = a_by_byte.times(byte_by_b)
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_groups, b_groups = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        group_by_b = Csr.of_entries(b_groups, np.arange(len(b)), len(cuts))
        group_links = Csr(np.arange(len(a) + 1), a_groups).times(group_by_b)

        # Where each word begins among the A tokens, and so among everything else.
        a_begins = np.cumsum([0, *map(len, a_ids)])
        b_begins = np.cumsum([0, *map(len, b_ids)])
        word_ends = np.concatenate([[0], a_ends])[a_begins]
        groups = np.searchsorted(cuts, word_ends, side="right")
        begins = [a_begins, b_begins, groups, links.begins[a_begins], group_links.begins[a_begins]]
        pairs = a[links.rows()] * len(self.b_tokens) + b[links.columns]

        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        a_cuts = np.searchsorted(a_groups, np.arange(len(cuts) + 1)).tolist()
        b_cuts = group_by_b.begins.tolist()
        texts = [
            ",".join(a_text[a_cuts[g] : a_cuts[g + 1]]) + "|" + ",".join(b_text[b_cuts[g] : b_cuts[g + 1]])
            for g in range(len(cuts))
        ]
        self.texts += [";".join(texts[i:j]) for i, j in zip(groups.tolist(), groups[1:].tolist())]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.chars += sum(map(len, words))
        self.numbers = np.concatenate([self.numbers, np.diff(np.stack(begins, axis=1), axis=0)])
        self.restored = np.concatenate([self.restored, restored])
        self.begins = np.concatenate([self.begins, self.begins[-1] + links.begins[a_begins][1:]])
        self.pairs = np.concatenate([self.pairs, pairs])


def _align(files: VocabularyFiles, model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(files, model)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_DOCS):
                some = batch.slice(first, BATCH_DOCS)
                texts = [WORD_START.split(" " + text) if text else [] for text in some.column("text").to_pylist()]
                if words.chars > CACHED_CHARS:
                    words.forget()
                new = {word for text in texts for word in text if word not in words.known}
                if new:
                    words.learn(list(new))
                yield _documents(some.column("id"), texts, words, row)
                row += some.num_rows

    return run


def _documents(ids: pa.Array, texts: list[list[str]], words: _Words, row: int) -> pa.RecordBatch:
    """Add up the words of each document; its pairs are listed once, with how often they occur."""
    found = [[words.known[word] for word in text] for text in texts]
    found = [doc if words.restored[doc].all() else [] for doc in found]
    groups = [";".join([words.texts[word] for word in doc]) for doc in found]
    digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups]
    owner = np.repeat(np.arange(len(found)), [len(doc) for doc in found])
    flat = np.array([word for doc in found for word in doc], dtype=np.int64)
    numbers = np.zeros((len(found), len(COLUMNS)), dtype=np.int64)
    np.add.at(numbers, owner, words.numbers[flat])

    size = len(words.known) + 1
    distinct, occurrences = np.unique(owner * size + flat, return_counts=True)
    pairs, source = pick(words.begins, words.pairs, distinct % size)
    space = len(words.a_bytes) * len(words.b_tokens)
    keys = (distinct // size)[source] * space + pairs
    order = np.argsort(keys)
    keys, begins = np.unique(keys[order], return_index=True)
    times = np.add.reduceat(occurrences[source][order], begins) if len(begins) else begins
    offsets = pa.array(np.searchsorted(keys, np.arange(len(found) + 1) * space).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [
            ids,
            pa.array(np.arange(row, row + len(found))),
            *[pa.array(column) for column in numbers.T],
            pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(keys % space)),
            pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
        ],
        names=["id", "row", *COLUMNS, "groups_sha256", "pairs", "times"],
    )
