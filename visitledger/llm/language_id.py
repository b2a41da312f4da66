"""Identify the language of texts with character language models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
START, END = "\x02", "\x03"
DISCOUNT = 0.75
MAX_CACHED_WORDS = 300_000
DOCS_AT_ONCE = 500
CALIBRATION_TEXTS = 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Level:
    """All n-grams of one length, as sorted hashes beside their log probabilities.

    Each row of ``scores`` has one value per language. ``contexts`` and
    ``backoffs`` hold, in the same way, what an n-gram unseen after a known
    context adds to the score of the next shorter one.
    """

    grams: np.ndarray
    scores: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


@dataclass
class LanguageModels:
    languages: list[str]
    levels: list[Level]
    unseen: float
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Log probability of the last character of each window, per language."""
        size = windows.shape[1]
        if not size:
            return np.full((len(windows), len(self.languages)), self.unseen, dtype=np.float32)
        level = self.levels[size - 1]
        place, known = _find(level.grams, _hash(windows))
        scores = level.scores[place]
        if not known.all():
            new = windows[~known]
            lower = self.log_probabilities(new[:, 1:])
            context, seen = _find(level.contexts, _hash(new[:, :-1]))
            lower[seen] += level.backoffs[context[seen]]
            scores[~known] = lower
        return scores

    def score_words(self, words: list[str]) -> np.ndarray:
        """Per word: log probability for each language, then the characters scored."""
        order = len(self.levels)
        letters = ["".join(filter(str.isalpha, w)) for w in words]
        result = np.zeros((len(words), len(self.languages) + 1), dtype=np.float32)
        filled = [i for i, w in enumerate(letters) if w]
        if not filled:
            return result
        windows, sizes = _windows([letters[i] for i in filled], order)
        starts = np.cumsum(sizes) - sizes
        result[filled, :-1] = np.add.reduceat(self.log_probabilities(windows), starts, axis=0)
        result[filled, -1] = sizes
        return result


def _windows(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that end at each character of the words, and at their ends."""
    text = "".join(START * (order - 1) + w + END for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    sizes = np.array([len(w) + 1 for w in words])
    before = np.repeat(np.arange(len(words)) * (order - 1), sizes)
    first = np.arange(sizes.sum()) + before
    return codes[first[:, None] + np.arange(order)], sizes


def _hash(windows: np.ndarray) -> np.ndarray:
    value = np.full(len(windows), windows.shape[1], dtype=np.uint64)
    for column in windows.T:
        value = (value ^ column) * MULTIPLIER
        value ^= value >> np.uint64(29)
    return value


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


def train(
    docs: DataFrame,
    order: int = 4,
    fit_docs: int = 3000,
    tolerance: float = 1.25,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModels | None:
    """Fit interpolated Kneser-Ney models on labelled texts.

    Uses about ``fit_docs`` whole documents per language, chosen by a hash of
    the text, so the n-gram tables stay small whatever the size of ``docs``.
    A quarter of them sets each language's limit for rejection: the entropy
    that 999 in 1000 stay below, times ``tolerance``. A few texts don't show how
    far a language's entropies reach, so one with fewer than
    ``CALIBRATION_TEXTS`` of them gets the limit of all languages' texts
    together, and there is no limit if these are too few as well. Rows without text or language teach nothing;
    without any other row there is no model (None).
    """
    labelled = docs.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang"))
    labelled = labelled.where("text is not null and lang is not null")
    sizes = dict(labelled.groupBy("lang").count().collect())
    if not sizes:
        return None
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    limit = F.lit(0.0)
    for language, count in sizes.items():
        limit = F.when(F.col("lang") == language, 1_000_000 * min(1.0, fit_docs / count)).otherwise(limit)
    chosen = labelled.where(place < limit)
    held_back = F.pmod(F.xxhash64(F.lit("calibration"), "text"), F.lit(4)) == 0
    fitted = chosen.where(~held_back) if sum(sizes.values()) >= 100 else chosen
    grams = (
        fitted.mapInArrow(_count_grams(order), "lang string, gram string, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    models = _build(sorted(sizes), grams, order)
    if models is None:
        return None
    held = chosen.where(held_back).select(F.lit(0).alias("id"), "text")
    entropies = (
        _apply(held, models).where(F.col("lang_pred") != UNKNOWN)
        .rollup("lang_pred").agg(F.percentile("entropy", 0.999).alias("limit"), F.count("*").alias("n"))
        .where(F.col("n") >= CALIBRATION_TEXTS).select("lang_pred", "limit").collect()
    )
    found = dict(entropies)
    pooled = found.get(None, np.inf)
    models.limits = np.array([tolerance * found.get(x, pooled) for x in models.languages])
    return models


def _count_grams(order: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[tuple[str, str]] = Counter()
            for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words.update((language, w) for w in text.lower().split())
            grams: Counter[tuple[str, str]] = Counter()
            for (language, word), n in words.items():
                letters = "".join(filter(str.isalpha, word))
                padded = START * (order - 1) + letters + END
                for i in range(len(letters) + 1 if letters else 0):
                    grams[language, padded[i : i + order]] += n
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([x[0] for x in grams], pa.string()),
                    pa.array([x[1] for x in grams], pa.string()),
                    pa.array(list(grams.values()), pa.int64()),
                ],
                names=["lang", "gram", "n"],
            )

    return count


def _build(languages: list[str], grams, order: int) -> LanguageModels | None:
    """Turn n-gram counts into interpolated Kneser-Ney log probabilities."""
    if not len(grams):
        return None
    text = "".join(grams["gram"])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(-1, order)
    _, first, row = np.unique(_hash(codes), return_index=True, return_inverse=True)
    windows = codes[first]
    counts = np.zeros((len(windows), len(languages)))
    counts[row, [languages.index(x) for x in grams["lang"]]] = grams["n"]
    tables = [(windows, counts)]
    while windows.shape[1] > 1:  # a shorter n-gram counts once for each character before it
        _, first, row = np.unique(_hash(windows[:, 1:]), return_index=True, return_inverse=True)
        shorter = np.zeros((len(first), len(languages)))
        np.add.at(shorter, row, counts > 0)
        windows, counts = windows[first, 1:], shorter
        tables.append((windows, counts))
    unseen = -np.log(len(windows) + 1)
    levels: list[Level] = []
    models = LanguageModels(languages, levels, float(unseen))
    for windows, counts in reversed(tables):
        contexts, row = np.unique(_hash(windows[:, :-1]), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, row, counts)
        np.add.at(kinds, row, counts > 0)
        known = total > 0
        backoff = np.where(known, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        lower = np.exp(models.log_probabilities(windows[:, 1:]).astype(np.float64))
        own = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[row]
        scores = np.log(own + backoff[row] * lower)
        hashes = _hash(windows)
        place = np.argsort(hashes)
        levels.append(
            Level(hashes[place], scores[place].astype(np.float32), contexts, np.log(backoff).astype(np.float32))
        )
    return models


def identify(
    docs: DataFrame, models: LanguageModels | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Language of every text.

    Returns one row per row of ``docs``: the id, ``lang_pred`` (the language
    of lowest cross-entropy per character), ``score`` (0 to 1, its weight
    against the others), ``entropy``, and ``rejected``, true if the entropy
    exceeds the language's limit: the text is then in none of the languages.
    A null text, one without letters, or any text where no model could be
    trained is ``und``, with score 0, and rejected. An empty table gives no
    rows; other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return _apply(source, models).withColumnRenamed("id", id_column)


def keep_identified(docs: DataFrame, models: LanguageModels | None, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages, as they are.

    Rejects what ``identify`` marks as rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _DocumentScorer(shared.value) if shared.value else None
        for batch in batches:
            texts = batch.column(text_column).to_pylist()
            keep = [not rejected for *_, rejected in scorer(texts)] if scorer else [False] * len(texts)
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _apply(source: DataFrame, models: LanguageModels | None) -> DataFrame:
    shared = source.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _DocumentScorer(shared.value) if shared.value else None
        for batch in batches:
            texts = batch.column("text").to_pylist()
            results = scorer(texts) if scorer else [(UNKNOWN, 0.0, None, True)] * len(texts)
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            columns = [pa.array(c, kind) for c, kind in zip(zip(*results) if results else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *columns], names=["id", "lang_pred", "score", "entropy", "rejected"]
            )

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, lang_pred string, score double, entropy double, rejected boolean")


class _DocumentScorer:
    """Scores texts as sums over their words, each distinct word scored once."""

    def __init__(self, models: LanguageModels) -> None:
        self.models = models
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, len(models.languages) + 1), dtype=np.float32)

    def __call__(self, texts: list[str | None]) -> list[tuple[str, float, float | None, bool]]:
        parts = (texts[i : i + DOCS_AT_ONCE] for i in range(0, len(texts), DOCS_AT_ONCE))
        return [result for part in parts for result in self._judge_all(part)]

    def _judge_all(self, texts: list[str | None]) -> list[tuple[str, float, float | None, bool]]:
        documents = [(text or "").lower().split() for text in texts]
        if len(self.places) > MAX_CACHED_WORDS:
            self.places, self.scores = {}, self.scores[:0]
        new = list({w for words in documents for w in words if w not in self.places})
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.scores = np.concatenate([self.scores, self.models.score_words(new)])
        return [self._judge(words) for words in documents]

    def _judge(self, words: list[str]) -> tuple[str, float, float | None, bool]:
        rows = np.fromiter(map(self.places.__getitem__, words), dtype=np.int64, count=len(words))
        *totals, characters = self.scores[rows].sum(axis=0, dtype=np.float64)
        if not characters:
            return UNKNOWN, 0.0, None, True
        entropies = -np.array(totals) / characters
        best = int(entropies.argmin())
        score = 1 / np.exp(entropies[best] - entropies).sum()
        limits = self.models.limits
        rejected = bool(len(limits) and entropies[best] > limits[best])
        return self.models.languages[best], float(score), float(entropies[best]), rejected
