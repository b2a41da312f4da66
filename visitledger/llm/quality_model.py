"""Score the quality of documents with gradient-boosted trees over their statistics."""

from __future__ import annotations

import operator
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.session import materialize

# Labelled documents that a model is fitted on, chosen by a hash of their ids.
MAX_LABELLED = 20_000
BATCH_DOCS = 500
BYTES_AT_ONCE = 1 << 20

# Kinds of bytes. Each gives one statistic, its share of the text.
KINDS = [
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\r\n",
    bytes(range(128, 256)),
]
# After these: words, characters a word, different words, words equal to the one before, the most
# frequent word, words without a letter or digit, lines a word, different lines.
N_STATISTICS = len(KINDS) + 8


@dataclass(frozen=True)
class Trees:
    """Complete binary trees in arrays, a row for each tree.

    Node i of a tree sends a row on to node 2i + 1, or to 2i + 2 if the
    statistic ``feature[i]`` is above ``limit[i]``. What follows the last
    inner nodes are the leaves, in order.
    """

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of a good document, for all rows and trees at once."""
        tree = np.arange(len(self.leaf))
        row = np.arange(len(statistics))[:, None]
        node = np.zeros((len(statistics), len(tree)), dtype=np.int64)
        for _ in range(self.leaf.shape[1].bit_length() - 1):
            above = statistics[row, self.feature[tree, node]] > self.limit[tree, node]
            node = 2 * node + 1 + above
        total = self.start + self.leaf[tree, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_labelled: int = MAX_LABELLED,
) -> Trees | None:
    """Fit trees to documents with a label from 0 (bad) to 1 (good); None without any.

    An id with several labels has their mean; null labels and ids are left
    out. Of texts that share an id, the one with the smallest statistics counts.
    """
    chosen = (
        labels.select(F.col(id_column).alias("label_id"), F.col(label_column).cast("double").alias("label"))
        .where("label_id IS NOT NULL AND label BETWEEN 0 AND 1")
        .groupBy("label_id")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("label_id"), "label_id")
        .limit(max_labelled)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    chosen = F.broadcast(materialize(chosen, "labels"))
    labelled = texts.join(chosen, F.col("id") == F.col("label_id")).select("id", "text", "label")
    id_type = labelled.schema["id"].dataType.simpleString()
    measured = labelled.mapInArrow(_measure, f"id {id_type}, label double, statistics array<double>")
    one_text = measured.groupBy("id", "label").agg(F.min("statistics").alias("statistics"))
    rows = one_text.orderBy("id").collect()
    if not rows:
        return None
    return fit_trees(np.array([r["statistics"] for r in rows]), np.array([r["label"] for r in rows]))


def score_quality(
    docs: DataFrame, trees: Trees | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Returns the id and ``score`` (0 to 1, higher is better) of every document.

    A null text counts as an empty one. Without trees every score is 0.5.
    Repeated rows are scored as often as they occur; other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_DOCS):
                some = batch.slice(first, BATCH_DOCS)
                scores = trees.score(statistics(some.column("text"))) if trees else np.full(some.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([some.column("id"), pa.array(scores)], names=["id", "score"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", id_column)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, BATCH_DOCS):
            some = batch.slice(first, BATCH_DOCS)
            yield pa.RecordBatch.from_arrays(
                [some.column("id"), some.column("label"), pa.array(list(statistics(some.column("text"))))],
                names=["id", "label", "statistics"],
            )


def statistics(texts: pa.Array) -> np.ndarray:
    """What describes each text, a row for each; mostly shares, so that length alone decides little."""
    found = np.zeros((len(texts), N_STATISTICS))
    kinds = np.zeros((256, len(KINDS)))
    for kind, members in enumerate(KINDS):
        kinds[list(members), kind] = 1
    marks = set(string.punctuation)
    for row, text in enumerate(texts.to_pylist()):
        if not text:
            continue
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        counts = sum(
            np.bincount(raw[i : i + BYTES_AT_ONCE], minlength=256) for i in range(0, len(raw), BYTES_AT_ONCE)
        )
        found[row, : len(KINDS)] = counts @ kinds / len(raw)
        words, lines = text.split(), text.splitlines()
        if words:
            n, often = len(words), Counter(words)
            found[row, len(KINDS) :] = [
                n,
                len(text) / n,
                len(often) / n,
                sum(map(operator.eq, words, words[1:])) / n,
                max(often.values()) / n,
                sum(count for word, count in often.items() if marks.issuperset(word)) / n,
                len(lines) / n,
                len(set(lines)) / len(lines),
            ]
    return found


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.15,
    least_weight: float = 1.0,
) -> Trees:
    """Boost trees on the logistic loss, choosing splits from histograms.

    Every statistic is cut at up to ``bins`` - 1 of its quantiles. Each level
    of a tree then needs only the sums of gradients by node, statistic and
    bin. A side of a split has a weight (sum of second derivatives) of at
    least ``least_weight``.
    """
    n, width = rows.shape
    cuts = np.quantile(rows, np.arange(1, bins) / bins, axis=0, method="lower").T
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f]) for f in range(width)], axis=1)
    mean = np.clip(labels.mean(), 0.001, 0.999)
    start = float(np.log(mean / (1 - mean)))
    inner = 2**depth - 1
    feature = np.zeros((n_trees, inner), dtype=np.int64)
    limit = np.full((n_trees, inner), np.inf)
    leaf = np.zeros((n_trees, inner + 1))
    total = np.full(n, start)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cell = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            shape = (nodes, width, bins)
            slopes, weights = (
                np.bincount(cell, np.repeat(x, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
                for x in (slope, weight)
            )
            gain = _gain(slopes, weights) + _gain(slopes[..., -1:] - slopes, weights[..., -1:] - weights)
            gain -= _gain(slopes[..., -1:], weights[..., -1:])
            allowed = (weights >= least_weight) & (weights[..., -1:] - weights >= least_weight)
            gain = np.where(allowed, gain, 0)[..., :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(nodes), best] > 1e-9
            feature[tree, first : first + nodes] = best // (bins - 1)
            limit[tree, first : first + nodes] = np.where(split, cuts[best // (bins - 1), best % (bins - 1)], np.inf)
            above = rows[np.arange(n), feature[tree, node]] > limit[tree, node]
            node = 2 * node + 1 + above
        slopes, weights = (np.bincount(node - inner, x, inner + 1) for x in (slope, weight))
        leaf[tree] = rate * slopes / (weights + 1)
        total += leaf[tree, node - inner]
    return Trees(start, feature, limit, leaf)


def _gain(slopes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return slopes**2 / (weights + 1)
