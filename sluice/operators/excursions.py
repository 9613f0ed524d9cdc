"""When goods got warm: episodes of each device, trips and deliveries that were affected.

All of these read telemetry facts.  An instant is warm if any reading of the device at
that time is an excursion; readings without a temperature count for nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.intervals import within_intervals


def excursion_episodes(readings: DataFrame) -> DataFrame:
    """Longest runs of warm instants of each device, with no other instant of it between them.

    Runs are first found within each device's day, so the history of a busy device is never sorted
    as a whole.  One row per device and day then tells which run of an earlier day goes on, however
    many days it has lasted, and the parts of one run are added up.
    """
    readings = readings.where("temperature_c is not null").select("device_id", F.col("corrected_ts").alias("at"), "is_excursion", "temperature_c")
    readings = readings.withColumn("day", F.to_date("at")).repartition("device_id", "day")
    warm_only = F.when(F.col("is_excursion"), F.col("temperature_c"))
    instants = readings.groupBy("device_id", "day", "at").agg(F.count_if("is_excursion").alias("readings"), F.max(warm_only).alias("hottest"))

    in_day = Window.partitionBy("device_id", "day").orderBy("at")
    warm, before = F.col("readings") > 0, F.lag("readings").over(in_day)
    instants = instants.select("*", F.lead("at").over(in_day).alias("next"), before.isNull().alias("first"), (warm & (F.coalesce(before, F.lit(0)) == 0)).alias("begins"))
    instants = instants.withColumn("run", F.count_if("begins").over(in_day))
    # Cold instants form groups of their own, which only tell how a day begins and ends.
    runs = instants.groupBy("device_id", "day", "run", warm.alias("warm")).agg(
        F.min("at").alias("started_at"), F.max("at").alias("last_warm_at"), F.max_by("next", "at").alias("ended_at"),
        F.sum("readings").alias("warm_readings"), F.max("hottest").alias("max_temperature_c"),
        F.bool_or("first").alias("opens"), F.bool_or(F.col("next").isNull()).alias("closes"),
    )
    days = runs.groupBy("device_id", "day").agg(
        F.min("started_at").alias("day_starts"), F.bool_or(F.col("opens") & F.col("warm")).alias("warm_first"), F.bool_or(F.col("closes") & F.col("warm")).alias("warm_last"),
        F.bool_and("warm").alias("warm_through"), F.max(F.when(F.col("closes") & F.col("warm"), F.col("started_at"))).alias("last_run"),
    )
    by_day = Window.partitionBy("device_id").orderBy("day")
    days = days.select("*", (F.col("warm_first") & F.coalesce(F.lag("warm_last").over(by_day), F.lit(False))).alias("goes_on"), F.lead("day_starts").over(by_day).alias("next_day_starts"))
    own_start = F.when(~(F.col("warm_through") & F.col("goes_on")), F.col("last_run"))
    days = days.select("device_id", "day", "goes_on", "next_day_starts", F.last(own_start, True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("run_started"))

    parts = runs.where("warm").join(days, ["device_id", "day"])
    start = F.when(F.col("opens") & F.col("goes_on"), F.col("run_started")).otherwise(F.col("started_at"))
    ended = F.coalesce("ended_at", "next_day_starts")
    return parts.groupBy("device_id", start.alias("started_at")).agg(
        F.max("last_warm_at").alias("last_warm_at"), F.max_by(ended, "last_warm_at").alias("ended_at"),
        F.sum("warm_readings").alias("warm_readings"), F.max("max_temperature_c").alias("max_temperature_c"),
    )


def carrier_trip_excursions(readings: DataFrame, trips: DataFrame, carriers: DataFrame) -> DataFrame:
    """Chilled trips by month and carrier: how many were observed, and how many of these got too warm.

    A reading belongs to every trip of its device that was under way.  Trips without a reading are not
    observed, and never count as safe.
    """
    chilled = trips.where("is_chilled = 1").select("trip_id", "device_id", "carrier_id", "departed_at", "arrived_at")
    measured = readings.where("temperature_c is not null").select("device_id", "corrected_ts", "is_excursion")
    inside = within_intervals(measured, chilled, "device_id", "corrected_ts", "departed_at", "arrived_at")
    observed = inside.groupBy("trip_id").agg(F.bool_or("is_excursion").alias("breached"))
    month = F.trunc("departed_at", "month").alias("month")
    counts = chilled.join(observed, "trip_id", "left").groupBy(month, "carrier_id").agg(
        F.count("*").alias("chilled_trips"), F.count("breached").alias("observed_trips"), F.count_if("breached").alias("breached_trips"),
    )
    # Hundredths of a percent in whole numbers, so that halves round up exactly.
    rate = F.expr("if(observed_trips > 0, (20000 * breached_trips + observed_trips) div (2 * observed_trips), null)").cast("decimal(36,0)") / F.lit(100)
    named = counts.join(carriers.select("carrier_id", "carrier_name"), "carrier_id", "left")
    return named.select("month", "carrier_id", "carrier_name", "chilled_trips", "observed_trips", "breached_trips", rate.cast("decimal(38,2)").alias("breach_rate_pct"))


def warm_deliveries(readings: DataFrame, deliveries: DataFrame, trips: DataFrame, orders: DataFrame) -> DataFrame:
    """Deliveries whose goods were aboard a chilled trip while a reading was too warm.

    Goods are aboard from the trip's departure until their own delivery, whenever the trip ended.
    """
    chilled = trips.where("is_chilled = 1").select("trip_id", "device_id", "carrier_id", "departed_at")
    aboard = deliveries.select("delivery_id", "order_number", "trip_id", "delivery_status", "delivered_at").join(chilled, "trip_id")
    warm = readings.where("is_excursion").select("device_id", "corrected_ts", "temperature_c")
    found = within_intervals(warm, aboard.select("delivery_id", "device_id", "departed_at", "delivered_at"), "device_id", "corrected_ts", "departed_at", "delivered_at", closed=True)
    affected = found.groupBy("delivery_id").agg(
        F.count("*").alias("warm_readings"), F.min("corrected_ts").alias("first_warm_at"), F.max("corrected_ts").alias("last_warm_at"), F.max("temperature_c").alias("max_temperature_c"),
    )
    known = aboard.join(affected, "delivery_id").join(orders.select("order_number", "outlet_code"), "order_number", "left")
    return known.select(
        "delivery_id", "order_number", "outlet_code", "trip_id", "carrier_id", "delivery_status", "delivered_at",
        "warm_readings", "first_warm_at", "last_warm_at", "max_temperature_c",
    )
