"""How long requests stay open, and which problems come back after they were closed."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.temporal import ts_lit
from civicflow.functions.text import collapse_upper

#: Hours after which the curve is read, by column.
CURVE_HOURS = {"closed_1_day_pct": 24, "closed_3_days_pct": 72, "closed_1_week_pct": 168, "closed_1_month_pct": 720}
#: Share still open at the median, with room for rounding of the product.
HALF_OPEN = 0.5 + 1e-9


def time_to_close_curve(silver: DataFrame, dim_ct: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Share of requests closed within a day, three days, a week and a month, and the median time to close.

    Requests still open count for as long as they have waited (the Kaplan-Meier
    estimate), so that areas with many recent requests don't look slower or faster than
    they are. `median_hours` is NULL where more than half are estimated to stay open.
    Requests without borough or complaint type are left out.

    Requests are counted per whole second of their duration before they are put in
    order, so a group's window holds distinct durations, however many requests it has.
    """
    now = ts_lit(as_of)
    closed = F.coalesce(F.col("closed_date") < now, F.lit(False))
    waited = F.timestamp_diff("SECOND", F.col("created_date"), now)
    rows = silver.where(F.col("borough").isNotNull() & F.col("complaint_type").isNotNull() & (F.col("created_date") < now))
    by_type = rows.groupBy("borough", "complaint_type", F.when(closed, F.round(F.col("response_hours") * 3600).cast("long")).otherwise(waited).alias("seconds")).agg(
        F.count("*").alias("requests"), F.count_if(closed).alias("closed"))
    group = ["borough", "complaint_category"]
    durations = (by_type.join(dim_ct.select("complaint_type", "complaint_category"), "complaint_type").groupBy(*group, "seconds")
                 .agg(F.sum("requests").alias("requests"), F.sum("closed").alias("closed")))

    still_open = F.sum("requests").over(Window.partitionBy(*group).orderBy(F.desc("seconds")))
    # Products of shares are sums of logarithms; that of zero is NULL in Spark.
    stays = F.coalesce(F.ln((F.col("still_open") - F.col("closed")) / F.col("still_open")), F.lit(-math.inf))
    steps = durations.withColumn("still_open", still_open).withColumn("stays", stays)
    curve = steps.withColumn("open", F.exp(F.sum("stays").over(Window.partitionBy(*group).orderBy("seconds"))))
    open_after = lambda hours: F.exp(F.coalesce(F.sum(F.when(F.col("seconds") <= hours * 3600, F.col("stays"))), F.lit(0.0)))
    return curve.groupBy(*group).agg(
        F.sum("requests").alias("requests"), F.sum("closed").alias("closed_requests"),
        *[(100 * (1 - open_after(hours))).alias(name) for name, hours in CURVE_HOURS.items()],
        (F.min(F.when(F.col("open") <= HALF_OPEN, F.col("seconds"))) / 3600).alias("median_hours"))


def returning_problems(silver: DataFrame, as_of: dt.datetime, within_hours: int = 720) -> DataFrame:
    """Closed requests after which the same complaint came again on the same street.

    `returns` counts the other requests created from the closing time until
    `within_hours` later, both included; the earliest of them is named. Streets are
    compared ignoring case and runs of blanks.

    No pairs are formed. Each request adds its creation, its closing time and the end of
    its time to a timeline of the problem. The creations after either point are counted
    within its hour and, from one row an hour, over all later hours. So a problem that
    holds a large share of all requests is spread over its hours.
    """
    known = F.col("complaint_type").isNotNull() & F.col("borough").isNotNull() & F.col("street_name").isNotNull()
    asks = F.col("closed_date") < ts_lit(as_of)
    creation = F.when(F.col("created_date").isNotNull(), F.struct(F.col("created_date").alias("at"), F.col("unique_key").alias("key")))
    # At one instant, a closing time comes before creations and the end of a request's time after them.
    point = lambda at, side, made=F.lit(None): F.struct(at.alias("at"), F.lit(side).alias("side"), made.alias("creation"))
    end = F.col("closed_date") + F.expr(f"INTERVAL {int(within_hours)} HOURS")
    points = F.array(point(F.col("created_date"), 1, creation), F.when(asks, point(F.col("closed_date"), 0)), F.when(asks, point(end, 2)))
    problem = F.struct("complaint_type", "borough", collapse_upper(F.col("street_name")).alias("street"))
    line = (silver.where(known)
            .select(problem.alias("problem"), "unique_key", "agency", "street_name", "created_date", "closed_date", asks.alias("asks"), F.inline(F.array_compact(points)))
            .where(F.col("at").isNotNull()).withColumn("hour", F.date_trunc("hour", "at")))

    rows_after = lambda keys, order: Window.partitionBy(*keys).orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, -1)
    later_hours, later = rows_after(["problem"], ["hour"]), rows_after(["problem", "hour"], ["at", "side", "unique_key"])
    hours = line.groupBy("problem", "hour").agg(F.count("creation").alias("n"), F.min("creation").alias("first")).select(
        "problem", "hour", F.sum("n").over(later_hours).alias("n_later"), F.last("first", True).over(later_hours).alias("next_later"))
    placed = line.withColumns({"n": F.count("creation").over(later), "next": F.last("creation", True).over(later)})
    at_once = F.col("created_date").eqNullSafe(F.col("closed_date"))
    asked = placed.where(F.col("asks") & ((F.col("side") != 1) | at_once)).join(hours, ["problem", "hour"])
    n, following = F.col("n") + F.coalesce("n_later", F.lit(0)), F.coalesce("next", "next_later")
    of = lambda side, value: F.max(F.when(F.col("side") == side, value))
    found = asked.groupBy("unique_key", "agency", "problem", "street_name", "created_date", "closed_date").agg(
        (of(0, n) - of(2, n)).alias("n"), of(0, following).alias("next"), of(1, following).alias("next_but_own"))
    # A request closed at the instant of its creation is among those it counted.
    own = at_once.cast("long")
    other = F.when(F.col("next.key") == F.col("unique_key"), F.col("next_but_own")).otherwise(F.col("next"))
    return found.withColumns({"returns": F.col("n") - own, "next": other}).where("returns > 0").select(
        "unique_key", "agency", "problem.complaint_type", "problem.borough", "street_name", "closed_date", "returns",
        F.col("next.key").alias("next_unique_key"), F.col("next.at").alias("next_created_date"))
