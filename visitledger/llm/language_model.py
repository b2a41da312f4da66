"""Stupid-backoff language-model scores of documents, computed with joins.

The model predicts each word from the word before it. It is counted over all
texts of the corpus, so rare words score low, and so do common words in an
order that nobody writes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.session import materialize

# The most frequent words and pairs would be hot keys of the join; they are scored where the documents lie.
MAX_FREQUENT = 500_000
MAX_FILTER_BITS = 1 << 29
MAX_BROADCAST_WORDS = 500_000
DOCS_AT_ONCE = 1000


def score_documents(
    docs: DataFrame,
    backoff: float = 0.4,
    min_count: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Mean log probability per word of every document.

    Returns one row per row of ``docs``: the id, ``n_words``, ``log_score``
    (sum of natural logarithms) and ``mean_log_score``, null without words.

    Words are separated by white space and lower-cased. A word after another
    scores the share of the first one's occurrences that the pair makes up. A
    pair seen fewer than ``min_count`` times backs off to the second word's
    share of all words, times ``backoff``; the first word of a text scores
    its share of all words.

    Words and pairs are counted, joined to each document's own and summed in
    tables partitioned by hash. Repeated rows count each time. A null or
    empty text has no words; an empty table gives no rows; other columns are
    ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = source.select("text").mapInArrow(_count_grams, "first long, second long, n long")
    counts = counts.groupBy("first", "second").agg(F.sum("n").alias("n"))
    counts = materialize(counts.where(F.col("second").isNull() | (F.col("n") >= min_count)), "ngrams")
    model = materialize(_gains(counts, backoff), "scores")
    frequent, rest = _split_frequent(model)
    lookup = docs.sparkSession.sparkContext.broadcast(Lookup(*frequent, _filter_bits(rest)))
    id_type = source.schema["id"].dataType.simpleString()
    used = source.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _grams_of_documents(lookup, float(np.log(backoff))),
        f"id {id_type}, row long, gram long, n int, n_words long, log_score double",
    )
    return (
        used.join(rest.select("gram", "gain"), "gram", "left")
        .groupBy("row")
        .agg(
            F.max("id").alias("id"),
            F.sum("n_words").alias("n_words"),
            F.sum(F.col("log_score") + F.col("n") * F.coalesce("gain", F.lit(0.0))).alias("log_score"),
        )
        .withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
        .select(F.col("id").alias(id_column), "n_words", "log_score", "mean_log_score")
    )


def _gains(counts: DataFrame, backoff: float) -> DataFrame:
    """What each occurrence of a word or pair adds to the score of its text.

    A word adds its own log probability, as if every pair backed off; a pair
    that doesn't back off adds the difference.
    """
    words = counts.where("second is null").select(F.col("first").alias("word"), F.col("n").alias("word_n"))
    total, distinct = words.agg(F.sum("word_n"), F.count("*")).first()
    total = float(total or 1)
    single = words.select(F.col("word").alias("gram"), F.col("word_n").alias("n"), F.log(F.col("word_n") / total).alias("gain"))
    if distinct <= MAX_BROADCAST_WORDS:
        words = F.broadcast(words)
    pairs = (
        counts.where("second is not null")
        .join(words.withColumnsRenamed({"word": "first", "word_n": "first_n"}), "first")
        .join(words.withColumnsRenamed({"word": "second", "word_n": "second_n"}), "second")
    )
    alone = backoff * F.col("second_n") / total
    gain = F.log(F.col("n") / F.col("first_n")) - F.log(alone)
    return single.union(pairs.select(_pair_column(F.col("first"), F.col("second")), "n", gain))


def _pair_column(first: Column, second: Column) -> Column:
    """The same number as ``_pair_keys``."""
    return first.bitwiseXOR(F.shiftleft(second, 31).bitwiseOR(F.shiftrightunsigned(second, 33)))


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    turned = second.view(np.uint64)
    return first ^ ((turned << np.uint64(31)) | (turned >> np.uint64(33))).view(np.int64)


def _split_frequent(model: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray], DataFrame]:
    """At most ``MAX_FREQUENT`` of the most frequent grams as sorted arrays, and the table of the others."""
    step = F.floor(8 * F.log2("n"))
    cut, taken = np.inf, 0
    for at, size in sorted(model.groupBy(step.alias("step")).count().collect(), reverse=True):
        taken += size
        if taken > MAX_FREQUENT:
            break
        cut = at
    found = model.where(step >= F.lit(float(cut))).select("gram", "gain").toArrow()
    grams, gains = found["gram"].to_numpy(), found["gain"].to_numpy()
    place = np.argsort(grams)
    return (grams[place], gains[place]), model.where(step < F.lit(float(cut)))


def _filter_bits(grams: DataFrame) -> np.ndarray:
    """Bits set at the lowest digits of each gram, to pass over grams that are in no table."""
    size = 1 << 10
    wanted = min(MAX_FILTER_BITS, 16 * grams.count())
    while size < wanted:
        size *= 2
    at = F.col("gram").bitwiseAND(F.lit(size - 1))
    bit = F.expr("shiftleft(1L, cast(gram & 63 as int))")
    found = grams.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(size // 64, dtype=np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


@dataclass
class Lookup:
    """Frequent grams with their gains, and a filter for all others."""

    grams: np.ndarray
    gains: np.ndarray
    bits: np.ndarray

    def gain(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gain of each gram, 0 unless frequent, and whether the table of the others may have it."""
        if len(self.grams):
            place = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            known = self.grams[place] == grams
            gains = np.where(known, self.gains[place], 0.0)
        else:
            known, gains = np.zeros(len(grams), dtype=bool), np.zeros(len(grams))
        at = grams.view(np.uint64) & np.uint64(64 * len(self.bits) - 1)
        listed = (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)
        return gains, ~known & (listed == 1)


def _word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text.

    Each text's words are let go before the next, so memory doesn't grow with the vocabulary.
    """
    split = ((text or "").lower().split() for text in texts)
    hashes = [np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words)) for words in split]
    return np.concatenate(hashes).view(np.int64), np.array([len(h) for h in hashes], dtype=np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the batches with their words' hashes, the row of each, and whether a word follows in the same text."""
    for batch in batches:
        for first in range(0, batch.num_rows, DOCS_AT_ONCE):
            some = batch.slice(first, DOCS_AT_ONCE)
            words, sizes = _word_hashes(some.column("text").to_pylist())
            rows = np.repeat(np.arange(len(sizes)), sizes)
            yield some, words, rows, np.flatnonzero(rows[1:] == rows[:-1])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (``second`` is null) and pairs of words with their occurrences."""
    for _, words, _, followed in _texts(batches):
        single, place, n = np.unique(words, return_inverse=True, return_counts=True)
        # Pairs come out sorted by their first word, which compresses better in the shuffle.
        pairs, pair_n = np.unique(place[followed] * len(single) + place[followed + 1], return_counts=True)
        first, second = np.divmod(pairs, max(len(single), 1))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([single, single[first]])),
                pa.concat_arrays([pa.nulls(len(single), pa.int64()), pa.array(single[second])]),
                pa.array(np.concatenate([n, pair_n])),
            ],
            names=["first", "second", "n"],
        )


def _grams_of_documents(lookup, log_backoff: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each document a row with its size and its frequent grams' score, and one per other gram that may be known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "row", "gram", "n", "n_words", "log_score"]
        for some, words, rows, followed in _texts(batches):
            size = some.num_rows
            grams = np.concatenate([words, _pair_keys(words[followed], words[followed + 1])])
            owners = np.concatenate([rows, rows[followed]])
            gains, other = lookup.value.gain(grams)
            scores = np.bincount(owners, gains, minlength=size)
            scores += log_backoff * np.bincount(rows[followed], minlength=size)
            grams, owners = grams[other], owners[other]
            order = np.lexsort((grams, owners))
            grams, owners = grams[order], owners[order]
            new = np.ones(len(grams), dtype=bool)
            new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
            starts = np.flatnonzero(new)
            n = np.diff(np.append(starts, len(grams)))
            # The documents' own rows have no gram: n is 0, and any number spreads them over the partitions.
            # Only they carry the id, to keep the others small.
            take = pa.array(np.concatenate([np.arange(size), owners[starts]]))
            none = np.zeros(len(starts), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([some.column("id"), pa.nulls(len(starts), some.column("id").type)]),
                    some.column("row").take(take),
                    pa.array(np.concatenate([some.column("row").to_numpy(), grams[starts]])),
                    pa.array(np.concatenate([np.zeros(size, dtype=np.int32), n.astype(np.int32)])),
                    pa.array(np.concatenate([np.bincount(rows, minlength=size), none])),
                    pa.array(np.concatenate([scores, none.astype(np.float64)])),
                ],
                names=names,
            )

    return run
