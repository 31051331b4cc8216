"""Demand by hours since rain began or ended.

A spell is an unbroken run of a zone's wet hours, or of its dry ones.  An hour
without a reading breaks it, and what follows has no known start.  Spells are
found per zone over its hours of a few years, a series bounded by the study
period; trips are summed per zone and hour before they meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincab.functions.calendar import STUDY_FIRST_DAY, STUDY_LAST_DAY, study_days, weekday_index


def spell_hours(wet_hours: DataFrame) -> DataFrame:
    """(zone, day, hour, spell, age): the wet and dry hours of spells with a known start.

    ``spell`` is 'wet' or 'dry' and ``age`` counts hours from the spell's first, which has age 0.
    """
    at = F.datediff("day", F.lit(STUDY_FIRST_DAY)) * 24 + F.col("hour")
    hours = wet_hours.select("zone", "day", F.posexplode("wet").alias("hour", "wet")).filter("wet IS NOT NULL")
    hours = hours.withColumn("at", at)
    zone = Window.partitionBy("zone").orderBy("at")
    before = F.lag(F.struct("at", "wet")).over(zone)
    follows = F.coalesce(before["at"] == F.col("at") - 1, F.lit(False))
    begins = ~follows | (before["wet"] != F.col("wet"))
    marked = hours.withColumn("start", F.when(begins, F.struct("at", follows.alias("known"))))
    started = marked.withColumn("start", F.last("start", ignorenulls=True).over(zone)).filter("start.known")
    kind = F.when(F.col("wet"), "wet").otherwise("dry")
    return started.select("zone", "day", "hour", kind.alias("spell"), (F.col("at") - F.col("start.at")).alias("age"))


def usual_rides(rides: DataFrame) -> DataFrame:
    """(zone, weekday, hour, usual): mean rides of a zone in that hour of the week, over all weeks of the study.

    ``rides`` has one row per zone, day and hour with any.
    """
    weeks = study_days(rides.sparkSession).groupBy(weekday_index(F.col("day")).alias("weekday")).agg(F.count(F.lit(1)).alias("weeks"))
    sums = rides.groupBy("zone", weekday_index(F.col("day")).alias("weekday"), "hour").agg(F.sum("rides").alias("n"))
    return sums.join(F.broadcast(weeks), "weekday").select("zone", "weekday", "hour", (F.col("n") / F.col("weeks")).alias("usual"))


def onset_demand(rides: DataFrame, spells: DataFrame) -> DataFrame:
    """Per kind of spell and age: zone-hours, rides in them, rides expected at those times of the week, and their ratio.

    ``rides`` has one row per zone, day and hour with any; ``spells`` is from
    ``spell_hours``.  Zones without rides are left out; ``ratio`` is NULL where none
    are expected.
    """
    study = spells.filter(F.col("day").between(F.lit(STUDY_FIRST_DAY), F.lit(STUDY_LAST_DAY)))
    study = study.join(rides.select("zone").distinct(), "zone", "left_semi").withColumn("weekday", weekday_index(F.col("day")))
    both = study.join(rides, ["zone", "day", "hour"], "left").join(usual_rides(rides), ["zone", "weekday", "hour"], "left")
    sums = both.groupBy("spell", F.col("age").cast("int").alias("age")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.coalesce(F.sum("rides"), F.lit(0)).cast("bigint").alias("rides"),
        F.coalesce(F.sum("usual"), F.lit(0.0)).alias("expected"),
    )
    return sums.withColumn("ratio", F.try_divide(F.col("rides").cast("double"), F.col("expected")))
