"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.llm.arrays import join_labels, whole_runs
from visitledger.llm.components import connected_components
from visitledger.session import materialize

SEED = 42
PLANES = 64


def fingerprints(docs: DataFrame, shingle_words: int, text_column: str = "text") -> DataFrame:
    """Replace the text by its 64-bit fingerprint, a signed long.

    Words are separated by ASCII white space, with A-Z lower-cased. Each run
    of ``shingle_words`` words is hashed; a bit is set if over half the
    hashes have it. A shorter text is one shingle; a null text or one without
    words has fingerprint 0. All other columns stay.
    """
    others = [c for c in docs.columns if c != text_column]
    source = docs.select(*others, F.col(text_column).alias("fingerprint"))
    schema = docs.select(*others, F.lit(0).cast("long").alias("fingerprint")).schema

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("fingerprint").cast(pa.binary())
            values = np.array([_fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
            columns = [*batch.columns[:-1], pa.array(values.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return source.mapInArrow(convert, schema)


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())]
    if not hashes:
        hashes = [digest(joined, SEED)]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    ones = np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def near_duplicate_groups(
    fingerprints: DataFrame, max_bits: int, tile_rows: int = 32768
) -> DataFrame:
    """Group distinct fingerprints that chains of close pairs connect.

    ``fingerprints`` has the column ``fingerprint``; two are linked if at most
    ``max_bits`` (7 or fewer) of their bits differ. Returns (node, component)
    for every fingerprint that is linked to another one.

    The 64 bits are cut into ``max_bits + 2`` blocks. Close fingerprints agree
    on two whole blocks at least, so only those that share the bits of a block
    pair are compared. A set of more than ``tile_rows`` is cut into parts, and
    each pair of parts becomes a task of its own. Tasks return one link per
    member and group, never all pairs.
    """
    masks = _shared_bits(max_bits)
    distinct = fingerprints.select("fingerprint").where("fingerprint is not null").distinct()
    shared = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("blocks", "bits"),
    )
    large = (
        shared.groupBy("blocks", "bits")
        .agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("parts"))
        .where("parts > 1")
    )
    parts = F.coalesce("parts", F.lit(1))
    tiles = (
        shared.join(large, ["blocks", "bits"], "left")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            "blocks",
            "bits",
            F.least("part", "other").alias("first"),
            F.greatest("part", "other").alias("second"),
            "fingerprint",
        )
    )
    keys = ["blocks", "bits", "first", "second"]
    links = (
        tiles.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_link_runs(keys, max_bits), "fingerprint long, linked long")
    )
    return connected_components(links)


def _shared_bits(max_bits: int) -> list[int]:
    """For each pair of blocks a mask of its bits, as a signed 64-bit number."""
    edges = np.linspace(0, PLANES, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << PLANES) if m >> (PLANES - 1) else m for m in masks]


def _link_runs(keys: list[str], max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in whole_runs(batches, keys):
            values = table.column("fingerprint").to_numpy().astype(np.int64)
            groups = np.arange(len(values))
            for left, right in close_pairs(values.view(np.uint64), runs, max_bits):
                groups = join_labels(groups, left, right)
            member = np.flatnonzero(groups != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[member]), pa.array(values[groups[member]])], names=["fingerprint", "linked"]
            )

    return link


def close_pairs(values: np.ndarray, runs: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in the same run whose values differ in few bits.

    Bit j of all values lies in one row of packed bits. Shifting these rows by
    s places sets every value against the one s places on, 64 pairs per word:
    XOR gives the differing bits, and carry-save adders count them in bitwise
    counters. Words in which every pair exceeds the limit are abandoned after
    each 16 rows.
    """
    count = len(values)
    words = count // PLANES + 2
    octets = np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(-1, 8)
    planes = np.zeros((PLANES, words * 8), dtype=np.uint8)
    packed = np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1, bitorder="little")
    planes[:, : packed.shape[1]] = packed
    planes = planes.view("<u8")
    run_of = np.full(words * PLANES, -1, dtype=np.int64)
    run_of[:count] = runs
    lanes = np.arange(PLANES)
    candidates = np.arange(words - 1)
    for shift in range(1, count):
        here = candidates[:, None] * PLANES + lanes
        there = np.minimum(here + shift, len(run_of) - 1)
        same = (run_of[here] == run_of[there]) & (run_of[here] >= 0)
        alive = np.packbits(same, axis=1, bitorder="little").view("<u8").ravel()
        candidates, alive = candidates[alive != 0], alive[alive != 0]
        if not len(candidates):
            return
        word, alive = _within(planes, candidates, alive, shift, max_bits)
        if len(word):
            hits = np.flatnonzero(np.unpackbits(alive.view(np.uint8), bitorder="little"))
            left = word[hits // PLANES] * PLANES + hits % PLANES
            yield left, left + shift


def _within(
    planes: np.ndarray, word: np.ndarray, alive: np.ndarray, shift: int, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """The words, and in them the pairs, that stay within ``max_bits``."""
    skip, bits = divmod(shift, PLANES)
    last = planes.shape[1] - 1
    counters = np.zeros((4, len(word)), dtype=np.uint64)  # ones, twos, fours, eight or more
    for top in range(0, PLANES, 16):
        rows = planes[top : top + 16]
        shifted = rows[:, np.minimum(word + skip, last)]
        if bits:
            after = rows[:, np.minimum(word + skip + 1, last)]
            shifted = (shifted >> np.uint64(bits)) | (after << np.uint64(PLANES - bits))
        differing = rows[:, word] ^ shifted
        ones, twos, fours, many = counters
        for i in range(0, 16, 4):
            a, b, c, d = differing[i : i + 4]
            ones, pair = _add(ones, a, b)
            ones, other_pair = _add(ones, c, d)
            twos, four = _add(twos, pair, other_pair)
            many, fours = many | (fours & four), fours ^ four
        alive = alive & ~_exceeds(ones, twos, fours, many, max_bits)
        open_words = alive != 0
        word, alive = word[open_words], alive[open_words]
        counters = np.array([ones, twos, fours, many])[:, open_words]
        if not len(word):
            break
    return word, alive


def _add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitwise sum and carry of three bits."""
    half = a ^ b
    return half ^ c, (a & b) | (half & c)


def _exceeds(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, many: np.ndarray, limit: int) -> np.ndarray:
    over, equal = many, ~many
    for counter, bit in ((fours, 4), (twos, 2), (ones, 1)):
        if limit & bit:
            equal = equal & counter
        else:
            over, equal = over | (equal & counter), equal & ~counter
    return over


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per row of ``docs``: the id, its ``fingerprint`` and its
    ``component_id``, the smallest id that is reachable by links between
    fingerprints of at most ``max_bits`` differing bits. Rows without id get
    the smallest id of their group as well, null if the group has none.
    Repeated rows stay; an empty table gives no rows; other columns are
    ignored.
    """
    marked = fingerprints(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), shingle_words
    )
    marked = materialize(marked, "fingerprints")
    return _with_groups(marked, max_bits).select(F.col("id").alias(id_column), "fingerprint", "component_id")


def _with_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """Add the smallest ``id`` of each row's group to rows with a fingerprint."""
    groups = near_duplicate_groups(marked, max_bits).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("group")
    )
    smallest = marked.groupBy("fingerprint").agg(F.min("id").alias("id"))
    smallest = smallest.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    names = smallest.groupBy("group").agg(F.min("id").alias("component_id"))
    return marked.join(smallest.select("fingerprint", "group").join(names, "group"), "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Columns stay as they are. Repeated rows, equal in id and text, stay once;
    of a group without any id one text stays.
    """
    key = F.xxhash64(id_column, text_column)
    identity = F.struct(F.col(id_column).isNull().alias("nameless"), F.col(id_column).alias("id"), key.alias("key"))
    marked = fingerprints(docs.select(identity.alias("id"), F.col(text_column).alias("text")), shingle_words)
    marked = materialize(marked, "fingerprints")
    kept = _with_groups(marked, max_bits).select("component_id.key").distinct()
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("row.*")
