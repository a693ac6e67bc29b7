"""Hourly output series per plant, forecasts a day ahead, and the scores that these must beat."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseries.functions.timestamps import resolution_minutes
from gridseries.operators.joins import broadcast_measured

HOUR_US = 3_600_000_000
SERIES = ["zone", "mrid", "production_type"]
# A forecast repeats the output of the same hour yesterday or a week ago.
LAG_HOURS = (24, 168)
# Outputs in MW that forecasts learn from; others are errors of measurement or units.
PLAUSIBLE_MW = (0, 100_000)
# How many hours before an hour the latest reading stands that its forecast may use.
AHEAD = 24


def hourly_panel(points: DataFrame) -> DataFrame:
    """Mean output of every plant and clock hour (UTC) from points of mixed resolution.

    ``points`` has zone, mrid, production_type, quantity, timestamp, resolution and record_id.
    A point stands for constant output over its resolution step, so it may cover part of an
    hour or several hours; an hour's mean is weighted by the time covered.  Of points repeated
    for the same plant, time and resolution the one with the highest record id counts.  Points
    without time, quantity or known resolution are left out, and hours without a point absent.
    """
    known = points.withColumn("_step", resolution_minutes("resolution").cast("long")).where(
        F.col("_step").isNotNull() & F.col("timestamp").isNotNull() & F.col("quantity").isNotNull())
    newest = (known.groupBy("zone", "mrid", "timestamp", "_step")
              .agg(F.max_by(F.struct("production_type", "quantity"), "record_id").alias("_p")))
    start = F.unix_micros("timestamp")
    spans = newest.select("zone", "mrid", "_p.*", start.alias("_from"),
                          (start + F.col("_step") * 60_000_000).alias("_to"))
    first, last = F.floor(F.col("_from") / HOUR_US), F.floor((F.col("_to") - 1) / HOUR_US)
    hours = spans.select("*", F.explode(F.sequence(first, last)).alias("_hour"))
    covered = (F.least("_to", (F.col("_hour") + 1) * HOUR_US) - F.greatest("_from", F.col("_hour") * HOUR_US)) / 6e7
    return (hours.withColumn("_min", covered).groupBy(*SERIES, F.timestamp_seconds(F.col("_hour") * 3600).alias("hour"))
            .agg((F.sum(F.col("quantity") * F.col("_min")) / F.sum("_min")).alias("mean_mw"),
                 F.sum("_min").alias("minutes")))


def persistence_scores(panel: DataFrame, lags: tuple[int, ...] = LAG_HOURS) -> DataFrame:
    """Errors of forecasting a plant's hour by its own output ``lag_hours`` earlier.

    Only fully covered hours whose earlier hour is fully covered too are scored.  A plant's
    hours are bounded by the calendar, so each series is ordered in one window partition and
    both forecasts come from one shuffle.
    """
    hour = F.floor(F.unix_seconds("hour") / 3600)
    series = Window.partitionBy(*SERIES).orderBy("_h")
    full = panel.where(F.col("minutes") >= 60).withColumn("_h", hour)
    forecasts = F.array(*[F.struct(F.lit(lag).alias("lag_hours"),
                                   F.first("mean_mw").over(series.rangeBetween(-lag, -lag)).alias("forecast"))
                          for lag in lags])
    scored = (full.withColumn("_f", forecasts).select("zone", "production_type", "mean_mw", F.inline("_f"))
              .where(F.col("forecast").isNotNull()))
    error = F.col("forecast") - F.col("mean_mw")
    return scored.groupBy("zone", "production_type", "lag_hours").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg("mean_mw").alias("mean_actual"))


def _type_levels(hours: DataFrame) -> DataFrame:
    """Mean output per ``production_type`` over all days that ended a day before ``_day`` began.

    Outputs are summed in whole kW, so the result does not depend on the order of the rows.
    """
    days = hours.groupBy("production_type", "_day").agg(
        F.sum(F.round(F.col("_mw") * 1000).cast("long")).alias("_kw"), F.count("_mw").alias("_n"))
    before = Window.partitionBy("production_type").orderBy("_day").rangeBetween(Window.unboundedPreceding, -2)
    return days.select("production_type", "_day", (F.sum("_kw").over(before) / F.nullif(F.sum("_n").over(before), F.lit(0)) / 1000).alias("_level"))


def day_ahead_forecast(panel: DataFrame, since: dt.datetime) -> DataFrame:
    """A forecast of every plant's output in each full hour from ``since`` on.

    Four forecasts compete: the latest output known a day ahead, the mean of a week, the mean of
    all earlier hours, and that of the same hour of the day.  Each hour takes the one that had the
    smallest mean error for this plant so far.  A plant without earlier hours gets the mean of its
    production type, or 0 if that is new too.  Neither forecasts nor their errors use readings
    less than ``AHEAD`` hours old.  All windows share the shuffle by plant.
    """
    hour = F.floor(F.unix_seconds("hour") / 3600)
    hours = panel.where(F.col("minutes") >= 60).select(
        *SERIES, "hour", "mean_mw", hour.alias("_h"), F.floor(hour / 24).alias("_day"), F.pmod(hour, F.lit(24)).alias("_clock"),
        F.when(F.col("mean_mw").between(*PLAUSIBLE_MW), F.col("mean_mw")).alias("_mw"))
    plant = Window.partitionBy(*SERIES).orderBy("_h")
    past = plant.rangeBetween(Window.unboundedPreceding, -AHEAD)
    same_clock = Window.partitionBy(*SERIES, "_clock").orderBy("_h").rangeBetween(Window.unboundedPreceding, -AHEAD)
    guesses = {"_all": F.avg("_mw").over(past), "_week": F.avg("_mw").over(plant.rangeBetween(-AHEAD - 167, -AHEAD)),
               "_same": F.avg("_mw").over(same_clock), "_last": F.last("_mw", ignorenulls=True).over(past)}
    guessed = hours.repartition(*SERIES).withColumns(guesses)
    scored = guessed.withColumns({f"{name}_error": F.avg(F.abs(F.col(name) - F.col("_mw"))).over(past) for name in guesses})
    # Of equal errors the first forecast in this order counts.
    ranked = [F.when(F.col(f"{name}_error").isNotNull() & F.col(name).isNotNull(),
                     F.struct(F.col(f"{name}_error").alias("error"), F.lit(i).alias("place"), F.col(name).alias("mw")))
              for i, name in enumerate(guesses)]
    wanted = scored.where(F.col("hour") >= F.lit(since)).withColumn("_best", F.least(*ranked)["mw"])
    return (wanted.join(broadcast_measured(_type_levels(hours)), ["production_type", "_day"], "left")
            .select(*SERIES, "hour", F.coalesce("_best", "_all", "_level", F.lit(0.0)).alias("forecast_mw"), "mean_mw"))
