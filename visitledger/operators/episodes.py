"""Episodes of care: visits of one customer that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def care_episodes(visits: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """One row per episode, with its span, visits, procedures and revenue.

    A visit more than ``max_gap_days`` after the customer's one before it
    begins a new episode. Visits without date or customer belong to none.

    Episodes are found over the customers' distinct visit days, which stay few
    however many visits a customer has. The visits are then joined by
    customer and day, so one customer's are spread over many tasks, and
    combined there before they are summed by episode.
    """
    known = visits.where("Data IS NOT NULL AND ClienteId IS NOT NULL")
    by_day = Window.partitionBy("ClienteId").orderBy("Data")
    gap = F.datediff("Data", F.lag("Data").over(by_day))
    days = known.select("ClienteId", "Data").distinct().withColumn("gap", gap)
    begins = F.when(F.col("gap") <= max_gap_days, 0).otherwise(1)
    days = days.select("ClienteId", "Data", F.sum(begins).over(by_day).cast("int").alias("episodio"))
    episodes = (
        known.join(days, ["ClienteId", "Data"])
        .groupBy("ClienteId", "episodio")
        .agg(
            F.min("Data").alias("inicio"),
            F.max("Data").alias("fim"),
            F.count(F.lit(1)).alias("visitas"),
            F.count_distinct("Procedimento").alias("procedimentos"),
            F.coalesce(F.sum("Receita"), F.lit(0)).cast("decimal(28,2)").alias("Receita"),
        )
    )
    before = F.lag("fim").over(Window.partitionBy("ClienteId").orderBy("episodio"))
    return episodes.withColumn("intervalo", F.datediff("inicio", before))
