"""Sample documents so that sources, languages and topics reach target weights."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.session import materialize

PROFILE_SIZE = 256
# Stored profiles are whole numbers of this length; nearer ones than SAME_PROFILE count as one.
PROFILE_UNIT = 50_000
SAME_PROFILE = 1 - 1e-8
MAX_LOCAL_CELLS = 100_000


def fit_topics(docs: DataFrame, topics: int = 8, text_column: str = "text", rounds: int = 20) -> np.ndarray:
    """Centres of the topics, clusters of texts with similar words.

    Fits k-means on the word profiles of all texts, in passes over them. It starts from
    profiles that are far apart. Fewer different profiles give fewer topics, but at
    least one. The order and the partitions of the texts make no difference.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles, counts = _profiles(batch.column("text"))
            whole = np.rint(profiles[counts > 0] * PROFILE_UNIT).astype("<u2")
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in whole], pa.binary())], names=["profile"])

    texts = docs.select(F.col(text_column).alias("text")).where("text is not null")
    profiles = materialize(texts.mapInArrow(run, "profile binary"), "profiles")
    centres = np.zeros((0, PROFILE_SIZE))
    while len(centres) < topics:
        farthest = profiles.mapInArrow(_farthest(centres), "nearness double, profile binary")
        found = farthest.orderBy("nearness", "profile").first()
        if found is None or found.nearness > SAME_PROFILE:
            return centres if len(centres) else np.zeros((1, PROFILE_SIZE))
        centres = np.vstack([centres, _unit(np.frombuffer(found.profile, dtype="<u2").astype(float)[None])])
    for _ in range(rounds):
        parts = profiles.mapInArrow(_sums(centres), "topic int, bucket int, total long")
        sums = np.zeros(centres.shape)
        for topic, bucket, total in parts.groupBy("topic", "bucket").agg(F.sum("total")).collect():
            sums[topic, bucket] = total
        moved = np.where(sums.any(axis=1, keepdims=True), _unit(sums), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _stored_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield np.frombuffer(b"".join(batch.column("profile").to_pylist()), dtype="<u2").reshape(-1, PROFILE_SIZE)


def _farthest(centres: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The profile of each batch that is least like any centre; of equal ones the first by its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for profiles in _stored_profiles(batches):
            # Rounded, as the last digits depend on how many rows are multiplied at once.
            nearness = (_unit(profiles.astype(float)) @ centres.T).max(axis=1, initial=0).round(9)
            least = nearness.min()
            profile = min(row.tobytes() for row in profiles[nearness == least])
            yield pa.RecordBatch.from_arrays([pa.array([least]), pa.array([profile], pa.binary())], names=["nearness", "profile"])

    return run


def _sums(centres: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up the profiles nearest to each centre, in whole numbers, whose order makes no difference."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.shape, dtype=np.int64)
        for profiles in _stored_profiles(batches):
            nearest = (profiles @ centres.T).round(4).argmax(axis=1)
            for topic in range(len(centres)):
                sums[topic] += profiles[nearest == topic].sum(axis=0, dtype=np.int64)
        topic, bucket = np.nonzero(sums)
        columns = [pa.array(topic.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(sums[topic, bucket])]
        yield pa.RecordBatch.from_arrays(columns, names=["topic", "bucket", "total"])

    return run


def _profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Relative word frequencies in hashed buckets, as unit vectors, and word counts."""
    profiles, counts = np.zeros((len(texts), PROFILE_SIZE)), np.zeros(len(texts), dtype=np.int64)
    for row, text in enumerate(texts.cast(pa.binary())):
        words = (text.as_py() or b"").lower().split()
        buckets = np.fromiter(map(crc32, words), dtype=np.int64, count=len(words)) % PROFILE_SIZE
        profiles[row], counts[row] = np.bincount(buckets, minlength=PROFILE_SIZE), len(words)
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12), counts


def sample_to_targets(
    docs: DataFrame,
    flatten: dict[str, float],
    keep: float = 0.7,
    topics: int = 8,
    rounds: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Choose documents so that the categories' shares of words meet targets.

    ``flatten`` names the columns to balance, ``topic`` among them if wanted
    (it is derived from the text), each with an exponent: a category with
    share s of all words aims at a share in proportion to s ** exponent, so 1
    leaves the column as it is and 0 makes its categories equal.

    Returns the chosen rows: the id, the category columns, ``n_words`` and
    ``probability``, the chance the row had. Together they hold about ``keep``
    of all words. Word totals per combination of categories are raked to the
    targets by iterative proportional fitting, never above what a combination
    has; its ratio of raked to present words is the probability. A row is
    chosen by a hash of id and text, so a rerun chooses the same rows.

    Every category has a target of its own, however many there are; a null is
    a category. Null and empty texts have no words, and
    the chance of their combination. An empty table gives no rows; other
    columns are ignored.
    """
    chosen = _choose(docs, flatten, keep, topics, rounds, id_column, text_column)
    return chosen.select(
        F.col("_id").alias(id_column), *[F.col(f"_{c}").alias(c) for c in flatten], "n_words", "probability"
    )


def keep_sampled(
    docs: DataFrame, flatten: dict[str, float], keep: float = 0.7, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """The rows of ``docs`` that ``sample_to_targets`` chooses, with their columns."""
    return _choose(docs, flatten, keep, id_column=id_column, text_column=text_column, whole_rows=True, **options)


def _choose(
    docs: DataFrame,
    flatten: dict[str, float],
    keep: float,
    topics: int = 8,
    rounds: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    whole_rows: bool = False,
) -> DataFrame:
    """Chosen rows as ``sample_to_targets`` describes them, or ``whole_rows`` of ``docs``."""
    centres = fit_topics(docs, topics, text_column=text_column) if "topic" in flatten else None
    columns = [f"_{c}" for c in flatten]
    described = _describe(docs, flatten, centres, id_column, text_column, whole_rows=False)
    described = materialize(described, "mixture")
    totals = materialize(described.groupBy(*columns).agg(F.sum("n_words").alias("words")), "mixture-totals")
    rows = _describe(docs, flatten, centres, id_column, text_column, whole_rows=True) if whole_rows else described
    exponents = list(flatten.values())
    if totals.count() <= MAX_LOCAL_CELLS:
        cells = totals.collect()
        chances = [(*c[:-1], float(r)) for c, r in zip(cells, _rake(cells, exponents, keep, rounds))]
        schema = ", ".join([*[f"{c} string" for c in columns], "probability double"])
        # Read back from files, the table has a known size, by which Spark chooses the join.
        table = materialize(docs.sparkSession.createDataFrame(chances, schema).coalesce(1), "mixture-chances")
    else:
        table = _rake_table(totals, columns, exponents, keep, rounds)
    chosen = rows.join(table, columns).where("_draw < probability")
    return chosen.select("_row.*") if whole_rows else chosen


def _describe(
    docs: DataFrame, flatten: dict[str, float], centres: np.ndarray | None, id_column: str, text_column: str, whole_rows: bool
) -> DataFrame:
    """Categories, words and a fixed draw from 0 to 1 for each row."""
    draw = F.pmod(F.xxhash64(F.lit("mixture"), id_column, text_column), F.lit(1 << 30)) / (1 << 30)
    names = [c for c in flatten if c != "topic"]
    source = docs.select(
        *([F.struct("*").alias("_row")] if whole_rows else []),
        F.col(id_column).alias("_id"),
        draw.alias("_draw"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(f"_{c}") for c in names],
        F.col(text_column).alias("_text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles, counts = _profiles(batch.column("_text"))
            topics = (profiles @ centres.T).argmax(axis=1) if centres is not None else np.zeros(len(counts), dtype=int)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(counts), pa.array(topics.astype(str), pa.string())],
                names=[*batch.schema.names[:-1], "n_words", "_topic"],
            )

    added = {"n_words": F.lit(0).cast("long"), "_topic": F.lit("")}
    return source.mapInArrow(run, source.drop("_text").withColumns(added).schema)


def _rake(cells: list, exponents: list[float], keep: float, rounds: int) -> np.ndarray:
    """Share of each combination's words to keep."""
    words = np.array([c[-1] for c in cells], dtype=np.float64)
    if not words.sum():
        return np.full(len(cells), keep)
    present, goal = words.copy(), words * keep
    margins = []
    for place, exponent in enumerate(exponents):
        names, group = np.unique([c[place] for c in cells], return_inverse=True)
        now = np.bincount(group, present)
        wanted = np.where(now > 0, np.maximum(now, 1e-9) / present.sum(), 0) ** exponent * (now > 0)
        margins.append((group, wanted / wanted.sum() * keep * present.sum()))
    for _ in range(rounds):
        for group, wanted in margins:
            now = np.bincount(group, goal)
            goal = np.minimum(present, goal * (wanted / np.maximum(now, 1e-9))[group])
    return np.where(present > 0, goal / np.maximum(present, 1e-9), keep)


def _rake_table(totals: DataFrame, columns: list[str], exponents: list[float], keep: float, rounds: int) -> DataFrame:
    """``_rake`` for more combinations than the driver should hold: the columns and ``probability``."""
    present = float(totals.agg(F.sum("words")).first()[0] or 0)
    if not present:
        return totals.select(*columns, F.lit(float(keep)).alias("probability"))
    margins = []
    for column, exponent in zip(columns, exponents):
        sizes = totals.groupBy(column).agg(F.sum("words").alias("now")).where("now > 0")
        sizes = materialize(sizes.select(column, F.pow(F.col("now") / present, F.lit(exponent)).alias("wanted")), "margin")
        scale = keep * present / sizes.agg(F.sum("wanted")).first()[0]
        margins.append((column, sizes.withColumn("wanted", F.col("wanted") * scale)))
    cells = totals.withColumn("goal", F.col("words") * F.lit(float(keep)))
    for _ in range(rounds):
        for column, wanted in margins:
            now = cells.groupBy(column).agg(F.sum("goal").alias("now"))
            factors = now.join(wanted, column).select(column, (F.col("wanted") / F.greatest("now", F.lit(1e-9))).alias("factor"))
            goal = F.least(F.col("words").cast("double"), F.col("goal") * F.coalesce("factor", F.lit(0.0)))
            cells = materialize(cells.join(factors, column, "left").withColumn("goal", goal).drop("factor"), "raked")
    chance = F.when(F.col("words") > 0, F.col("goal") / F.col("words")).otherwise(F.lit(float(keep)))
    return cells.select(*columns, chance.alias("probability"))
