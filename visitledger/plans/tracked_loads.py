"""Loads into the stored fact that can be taken back file by file.

Beside the store, a folder keeps each load's staged rows and what the store
held for their keys before. A withdrawal works out the visits of the withdrawn
files again from what is left: the last remaining row, else the row stored
before the first load, else nothing.

The store's own manifest says which loads and withdrawals count, so they take
effect together with the stored rows or not at all. One that was stopped can be
run again; withdrawing files twice, or in another order, ends in the same store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.functions.dates import month_start, ntz_literal
from visitledger.operators.dedup import feed_read_order
from visitledger.operators.store import VALUE_COLUMNS, integer_customer, same_key, store_batch
from visitledger.plans.landing import set_aside_misfits
from visitledger.schema import KEY_COLUMNS, STORE_COLUMNS
from visitledger.session import materialize, small_tasks
from visitledger.sources.store import StoredFactTable

REMOVED, REVERTED = "removida", "revertida"


@dataclass(frozen=True)
class Withdrawal:
    """Files and records withdrawn, and the stored visits that this removed or changed."""

    files: int
    records: int
    visits: DataFrame


@dataclass(frozen=True)
class TrackedLoads:
    """Loads into ``store``, kept track of in ``folder``.

    Rows that reach the store by other ways count as stored before the next
    tracked load of their key. Keys are compared exactly.
    """

    store: StoredFactTable
    folder: str

    def load(self, feed: DataFrame, quarantine: str, run_time: dt.datetime) -> None:
        """Merge feed records into the store; ``quarantine`` as in ``set_aside_misfits``."""
        name, number = self._next("load")
        fitting, counts = set_aside_misfits(feed, quarantine)
        fitting = fitting.drop("received_at")
        rows = fitting.withColumns({"ClienteId": integer_customer(), "number": F.lit(number)})
        rows.write.parquet(f"{self.folder}/{name}/rows")
        with small_tasks(feed.sparkSession, counts["rows"]):
            batch = materialize(store_batch(fitting).select(*KEY_COLUMNS, *VALUE_COLUMNS), "batch")
        stored = self.store.read()
        before = stored.join(batch, same_key(stored, batch), "left_semi")
        before.withColumn("number", F.lit(number)).write.parquet(f"{self.folder}/{name}/before")
        self.store.merge(batch, run_time, {name: number})

    def withdraw(self, files: DataFrame, run_time: dt.datetime) -> Withdrawal:
        """Take files, given by ``file_name``, back out of the store.

        Visits that stay keep their Id; only those whose values change get the
        run time as their load date. The visits returned have ``acao``
        ('removida' or 'revertida') and their revenue before and after.
        """
        if not self._names("load"):
            raise ValueError("nothing has been loaded yet")
        name, number = self._next("withdrawal")
        files.select("file_name").distinct().withColumn("number", F.lit(number)).write.parquet(f"{self.folder}/{name}")
        withdrawn = self._read([name])
        rows = self._read(self._names("load"), "/rows")
        taken = rows.join(withdrawn, "file_name", "left_semi")
        n_files, n_records = taken.agg(F.count_distinct("file_name"), F.count("*")).first()
        months = [r[0] for r in taken.select(month_start("Data")).distinct().collect()]
        left = materialize(self._what_is_left(rows, taken, months, [*self._names("withdrawal"), name]), "left")
        stored = self.store.read_months(months)
        s, l = stored.alias("s"), left.alias("l")
        differs = reduce(lambda a, b: a | b, [~F.col(f"s.{c}").eqNullSafe(F.col(f"l.value.{c}")) for c in VALUE_COLUMNS])
        known = F.col("l.Data").isNotNull()
        action = F.when(known & F.col("l.value").isNull(), REMOVED).when(known & differs, REVERTED)
        changed = {c: F.col(f"l.value.{c}") for c in VALUE_COLUMNS} | {"LoadDate": ntz_literal(run_time)}
        visits = materialize(
            s.join(l, same_key(s, l), "left").select(
                action.alias("acao"),
                F.col("s.Receita").alias("Receita_antes"),
                *[
                    F.when(action == REVERTED, changed[c]).otherwise(F.col(f"s.{c}")).alias(c) if c in changed else f"s.{c}"
                    for c in STORE_COLUMNS
                ],
            ),
            "withdrawal",
        )
        remaining = visits.where(F.col("acao").isNull() | (F.col("acao") != REMOVED)).select(*STORE_COLUMNS)
        self.store.overwrite_months(remaining, {name: number}, months)
        after = F.when(F.col("acao") == REVERTED, F.col("Receita")).alias("Receita_depois")
        return Withdrawal(
            n_files, n_records, visits.where("acao is not null").select(*KEY_COLUMNS, "acao", "Receita_antes", after)
        )

    def _what_is_left(self, rows: DataFrame, taken: DataFrame, months: list, withdrawals: list[str]) -> DataFrame:
        """For each key of the rows taken, the ``value`` it has without all withdrawn files; null if none.

        ``months`` are those of the rows taken; no other rows can have their keys.
        """
        near = month_start("Data").isin(months)
        last_withdrawn = self._read(withdrawals).groupBy("file_name").agg(F.max("number").alias("withdrawn"))
        value = F.struct(*VALUE_COLUMNS)
        stays = F.col("withdrawn").isNull() | (F.col("withdrawn") < F.col("number"))
        loaded = rows.where(near).join(last_withdrawn, "file_name", "left").select(
            *KEY_COLUMNS,
            F.col("number").alias("loaded"),
            F.when(stays, F.struct("number", feed_read_order().alias("order"))).alias("place"),
            value.alias("value"),
        )
        before = self._read(self._names("load"), "/before")
        before = before.where(near).select(*KEY_COLUMNS, F.col("number").alias("replaced"), value.alias("before"))
        original = F.when(F.min("replaced") == F.min("loaded"), F.min_by("before", "replaced"))
        return (
            loaded.unionByName(before, allowMissingColumns=True)
            .join(taken.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_semi")  # staged keys have no nulls
            .groupBy(*KEY_COLUMNS)
            .agg(F.coalesce(F.max_by("value", "place"), original).alias("value"))
        )

    def _read(self, names: list[str], part: str = "") -> DataFrame:
        return self.store.spark.read.parquet(*[f"{self.folder}/{name}{part}" for name in names])

    def _names(self, kind: str) -> list[str]:
        return [name for name in self.store.marks() if name.startswith(f"{kind}-")]

    def _next(self, kind: str) -> tuple[str, int]:
        """A new name, and a number above those of all loads and withdrawals so far."""
        marks = self.store.marks()
        numbers = [marks[name] for name in [*self._names("load"), *self._names("withdrawal")]]
        return f"{kind}-{uuid.uuid4().hex}", max(numbers, default=0) + 1
