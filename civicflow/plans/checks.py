"""Consistency checks between layers, the neighbourhood mart and approximate
variants of the response-time and location statistics for very large data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.config import BusinessRules
from civicflow.functions.numeric import mean_hours, pct, round_half_away
from civicflow.functions.keys import surrogate_key
from civicflow.functions.rules import classify_keywords
from civicflow.operators.cleaning import with_cleaned_columns
from civicflow.operators.mapping import with_mapped
from civicflow.plans.gold import MONTH, with_category

# Rank accuracy of approximate percentiles: error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of approximate distinct counts.
DISTINCT_RSD = 0.01


def orphan_fact_check(fact: DataFrame, dim_ct: DataFrame, dim_ag: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Per dimension: fact rows and fact rows whose key has no dimension row.

    One pass over the fact: each dimension's distinct keys are left-joined
    (broadcast once AQE sees their size) and the misses counted together.
    """
    checks = [("dim_complaint_type", "complaint_type_key", dim_ct),
              ("dim_agency", "agency_key", dim_ag),
              ("dim_location", "location_key", dim_loc)]
    f = fact.select(*[k for _, k, _ in checks])
    for i, (_, key, dim) in enumerate(checks):
        f = f.join(dim.select(key).distinct().withColumn(f"_hit{i}", F.lit(True)), key, "left")
    g = f.agg(F.count(F.lit(1)).alias("fact_rows"),
              *[F.count_if(F.col(f"_hit{i}").isNull()).alias(f"o{i}") for i in range(len(checks))])
    stacked = ", ".join(f"'{name}', o{i}" for i, (name, _, _) in enumerate(checks))
    out = g.selectExpr("fact_rows", f"stack({len(checks)}, {stacked}) as (dimension, orphan_rows)")
    return out.select("dimension", "fact_rows", "orphan_rows", (F.col("orphan_rows") == 0).alias("success"))


def _order_counts(df: DataFrame, layer: str) -> DataFrame:
    both = F.col("created_date").isNotNull() & F.col("closed_date").isNotNull()
    return df.agg(F.lit(layer).alias("layer"), F.count_if(both).alias("checked"),
                  F.count_if(both & (F.col("closed_date") < F.col("created_date"))).alias("violations"))


def temporal_order_check(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Requests closing before creation: in Bronze as delivered (every row) and in Silver."""
    out = _order_counts(bronze, "bronze").unionByName(_order_counts(silver, "silver"))
    return out.withColumn("success", F.col("violations") == 0)


def mart_nonempty_check(marts: dict[str, DataFrame]) -> DataFrame:
    """One row per mart: its row count and whether it has any row."""
    parts = [df.agg(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("rows")) for name, df in marts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("success", F.col("rows") > 0)


def neighborhood_heat_map(silver: DataFrame) -> DataFrame:
    """Volume per borough, community board and council district (NULL is a group),
    with open tickets, mean hours and the share of the borough's requests."""
    g = (silver.where(F.col("borough").isNotNull())
         .groupBy("borough", "community_board", "council_district")
         .agg(F.count(F.lit(1)).alias("total_requests"),
              F.count_if("is_open_ticket").alias("open_requests"),
              mean_hours(F.col("response_hours")).alias("_avg")))
    borough_total = F.sum("total_requests").over(Window.partitionBy("borough"))
    return g.select("borough", "community_board", "council_district", "total_requests", "open_requests",
                    round_half_away(F.col("_avg"), 1).alias("avg_response_hours"),
                    pct(F.col("total_requests"), borough_total, 2).alias("pct_of_borough"))


def approx_response_percentiles(fact: DataFrame, dim_ct: DataFrame,
                                accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p25/p50/p75/p95 per month, borough and category (same rows as the
    response-time mart). Each sketch has a fixed size, so memory stays bounded
    however many requests a group holds."""
    h = F.col("response_hours")
    rows = fact.where(h.isNotNull() & (h >= 0) & F.col("borough").isNotNull())
    keys = MONTH + ["borough", "complaint_category"]
    g = (with_category(rows, dim_ct).groupBy(*keys)
         .agg(F.count(F.lit(1)).alias("total_closed_requests"),
              F.percentile_approx(h, [0.25, 0.5, 0.75, 0.95], accuracy).alias("_p")))
    return g.select(*keys, "total_closed_requests",
                    *[F.col("_p")[i].alias(n) for i, n in enumerate(
                        ["p25_response_hours", "p50_response_hours", "p75_response_hours", "p95_response_hours"])])


def approx_overall_rt(fact: DataFrame, rules: BusinessRules | None = None,
                      accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """City-wide approximate percentiles with exact count, mean and SLA rates."""
    rules = rules or BusinessRules()
    h = F.col("response_hours")
    g = (fact.where(h.isNotNull() & (h >= 0))
         .agg(F.count(F.lit(1)).alias("total"), mean_hours(h).alias("_avg"),
              F.count_if(h <= F.lit(rules.same_day_hours)).alias("_same"),
              F.count_if(h > F.lit(rules.sla_hours)).alias("_breach"),
              F.percentile_approx(h, [0.25, 0.5, 0.75, 0.95], accuracy).alias("_p")))
    return g.select("total", round_half_away(F.col("_avg"), 1).alias("avg_hours"),
                    pct(F.col("_same"), F.col("total"), 1).alias("same_day_pct"),
                    pct(F.col("_breach"), F.col("total"), 1).alias("breach_pct"),
                    F.col("_p")[0].alias("p25_hours"), F.col("_p")[1].alias("median_hours"),
                    F.col("_p")[2].alias("p75_hours"), F.col("_p")[3].alias("p95_hours"))


def approx_unique_types_by_location(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct complaint types per borough and board estimated with HyperLogLog++."""
    return (silver.where(F.col("borough").isNotNull()).groupBy("borough", "community_board")
            .agg(F.count(F.lit(1)).alias("total_requests"),
                 F.approx_count_distinct("complaint_type", rsd).alias("approx_unique_complaint_types")))


def load_latency_by_month(bronze: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per creation month: how long requests took to reach Bronze.

    The delay of a request is from its creation to its first load stamp
    (requests without any stamp are left out). Per month: requests, the share
    first loaded more than `late_after_hours` after creation, and the exact
    median and 95th percentile of the delay in hours.
    """
    from civicflow.operators.percentiles import exact_percentiles

    first = (bronze.where(F.col("_pipeline_loaded_at").isNotNull())
             .groupBy("unique_key")
             .agg(F.min("created_date").alias("created"), F.min("_pipeline_loaded_at").alias("loaded")))
    delays = first.select(F.year("created").alias("created_year"), F.month("created").alias("created_month"),
                          F.greatest(F.timestamp_diff("SECOND", F.col("created"), F.col("loaded")),
                                     F.lit(0)).alias("_delay"))
    keys = ["created_year", "created_month"]
    g = delays.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("_delay") > F.lit(late_after_hours * 3600)).alias("_late"))
    p = exact_percentiles(delays, keys, F.col("_delay"), [0.5, 0.95]).drop("n")
    return (g.join(p, keys, "left")
            .select(*keys, "requests", pct(F.col("_late"), F.col("requests"), 1).alias("late_pct"),
                    round_half_away(F.col("p0"), 1).alias("median_delay_hours"),
                    round_half_away(F.col("p1"), 1).alias("p95_delay_hours"))
            .orderBy(*keys))


def layer_reconciliation(bronze: DataFrame, silver: DataFrame, fact: DataFrame, trends: DataFrame, agency_mart: DataFrame) -> DataFrame:
    """Rows of every layer per creation month of Bronze, and whether they balance.

    The marts leave out requests without complaint type or borough, and without agency;
    these are counted apart. Each layer is reduced to its months before they are lined up.
    """
    def months(df: DataFrame, **counts) -> DataFrame:
        return df.groupBy(*MONTH).agg(*[c.cast("long").alias(n) for n, c in counts.items()])

    rows = F.count("*")
    dated = bronze.select(F.year("created_date").alias("created_year"), F.month("created_date").alias("created_month"))
    layers = [months(silver, silver_rows=rows),
              months(fact, fact_rows=rows, no_type_or_borough=F.count_if(F.col("has_null_complaint_type") | F.col("borough").isNull()),
                     no_agency=F.count_if(F.col("agency_key") == surrogate_key(F.lit(None)))),
              months(trends, trends_requests=F.sum("total_requests")), months(agency_mart, agency_requests=F.sum("total_requests"))]
    out = months(dated, bronze_rows=rows)
    for layer in layers:
        same = [out[c].eqNullSafe(layer[c]) for c in MONTH]
        out = out.join(layer, same[0] & same[1], "left").drop(*[layer[c] for c in MONTH])
    columns = ["bronze_rows", "silver_rows", "fact_rows", "trends_requests", "no_type_or_borough", "agency_requests", "no_agency"]
    return out.fillna(0, columns).select(*MONTH, *columns, F.expr(
        "silver_rows = fact_rows and fact_rows = trends_requests + no_type_or_borough and fact_rows = agency_requests + no_agency").alias("balanced"))


def unmapped_code_report(latest: DataFrame, rules: BusinessRules, as_of: dt.datetime) -> DataFrame:
    """Values of the newest request rows that no code map covers, with their requests and first and last creation.

    Requests are counted per field and value first; only distinct values meet the maps.
    """
    cleaned = with_cleaned_columns(latest, rules, as_of, check_borough=False)
    fields = F.array(*[F.struct(F.lit(c).alias("field_name"), F.col(c).alias("field_value")) for c in ("complaint_type", "agency", "status", "borough")])
    values = (cleaned.select("created_date", F.inline(fields)).where("field_value is not null").groupBy("field_name", "field_value")
              .agg(F.count("*").alias("requests"), F.min("created_date").alias("first_created"), F.max("created_date").alias("last_created")))
    types = values.where("field_name = 'complaint_type'").withColumn("_category", classify_keywords(F.col("field_value"), rules.complaint_keywords, default=None))
    out = types.where("_category is null").drop("_category")
    for field, codes in (("agency", rules.agency_categories), ("status", rules.valid_statuses), ("borough", rules.valid_boroughs)):
        known = with_mapped(values.where(F.col("field_name") == field), "field_value", codes, "_code")
        out = out.unionByName(known.where("_code is null").drop("_code"))
    return out
