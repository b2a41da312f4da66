"""Concatenate tokenised documents and cut them into sequences of one length."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.llm.byte_bpe import TextEncoder, VocabularyFiles, parts
from visitledger.session import materialize

# Byte-level BPE never merges across a space that precedes a visible character.
WORD_START = re.compile(r"(?= \S)")
BATCH_DOCS = 200


def pack_documents(
    docs: DataFrame,
    ranks_file: str | None = None,
    sequence_tokens: int = 2048,
    end_token: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Lay all documents end to end and cut every ``sequence_tokens`` tokens.

    Returns the pieces, one row per document and sequence it reaches into:
    the id, ``start`` (tokens of the document before the piece), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Only the last sequence can
    be shorter than the others.

    ``ranks_file`` is a byte-level BPE as lines of token and rank, by default
    ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR. The JSON file of the
    same name beside it lists the special tokens; where a text holds one, it
    becomes that token's id. Each document ends with ``end_token``; a null or empty
    text is that token alone. Repeated rows are packed as often as they occur.
    An empty table gives no rows; other columns are ignored.

    The first pass tokenises and notes each document's place within its
    partition. The partitions' totals, one number each, add up to the places
    where they begin; the second pass cuts with these.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    tokens = materialize(
        source.mapInArrow(
            _tokenize(VocabularyFiles.read(ranks_file), end_token),
            f"id {id_type}, ids binary, part int, place long, doc_tokens long",
        ),
        "tokens",
    )
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens")).orderBy("part").collect()
    begins, at = {}, 0
    for part, total in totals:
        begins[part], at = at, at + total
    pieces = tokens.mapInArrow(
        _cut(begins, sequence_tokens),
        f"id {id_type}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long",
    )
    return pieces.withColumnRenamed("id", id_column)


def _tokenize(files: VocabularyFiles, end_token: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    special = files.special_tokens()
    # The longest first, as one special token may begin another. Without any, nothing matches.
    special_token = re.compile("(" + ("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)") + ")")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(files)
        small = max(*encoder.ranks.values(), *special.values(), end_token) < 2**16
        kind = np.dtype("<u2" if small else "<u4")
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_DOCS):
                some = batch.slice(first, BATCH_DOCS)
                ids = []
                for text in some.column("text"):
                    found = _document_ids(text.as_py() or "", encoder, special, special_token)
                    ids.append(struct.pack(f"<{len(found) + 1}{kind.char}", *found, end_token))
                counts = np.array([len(x) for x in ids], dtype=np.int64) // kind.itemsize
                places = place + np.cumsum(counts) - counts
                place += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("id"),
                        pa.array(ids, pa.binary()),
                        pa.array(np.full(len(ids), part, dtype=np.int32)),
                        pa.array(places),
                        pa.array(counts),
                    ],
                    names=["id", "ids", "part", "place", "doc_tokens"],
                )

    return run


def _document_ids(text: str, encoder: TextEncoder, special: dict[str, int], special_token: re.Pattern) -> list[int]:
    """The token ids of a text; every other part of it is a special token."""
    ids = []
    for place, some in enumerate(special_token.split(text)):
        if place % 2:
            ids.append(special[some])
        else:
            for part in parts(some, WORD_START):
                ids += encoder.encode(part)
    return ids


def _cut(begins: dict[int, int], sequence_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_DOCS):
                some = batch.slice(first, BATCH_DOCS)
                begin = np.array([begins[p] for p in some.column("part").to_pylist()], dtype=np.int64)
                begin += some.column("place").to_numpy()
                counts = some.column("doc_tokens").to_numpy()
                rows, token_ids = [], []
                for doc, (ids, at, count) in enumerate(zip(some.column("ids"), begin.tolist(), counts.tolist())):
                    raw = ids.as_buffer()
                    wide = np.frombuffer(raw, dtype=f"<u{raw.size // count}").astype("<u4")
                    start = 0
                    while start < count:
                        sequence, offset = divmod(at + start, sequence_tokens)
                        stop = min(count, start + sequence_tokens - offset)
                        rows.append((doc, start, stop - start, count, sequence, offset))
                        token_ids.append(wide[start:stop].tobytes())
                        start = stop
                doc, start, length, count, sequence, offset = np.array(rows, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("id").take(pa.array(doc)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(token_ids, pa.binary()),
                        pa.array(count),
                        pa.array(sequence),
                        pa.array(offset),
                    ],
                    names=names,
                )

    return run
