import bisect

from pyspark.sql import functions as F

from civicflow.plans import checks
from civicflow.plans.gold import MONTH, with_category
from civicflow.plans.layers import layers_for

QS = [(0.25, "p25_response_hours"), (0.5, "p50_response_hours"), (0.75, "p75_response_hours"),
      (0.95, "p95_response_hours")]


def test_approx_percentiles_are_group_values_within_rank_error(spark, sf01):
    lay = layers_for(spark, sf01)
    keys = MONTH + ["borough", "complaint_category"]
    h = F.col("response_hours")
    rows = with_category(lay.fact().where(h.isNotNull() & (h >= 0) & F.col("borough").isNotNull()),
                         lay.dim_complaint_type())
    values = {tuple(r[k] for k in keys): sorted(r["v"]) for r in
              rows.groupBy(*keys).agg(F.collect_list("response_hours").alias("v")).collect()}
    approx = checks.approx_response_percentiles(lay.fact(), lay.dim_complaint_type()).collect()
    assert len(approx) == len(values)
    for r in approx:
        vals = values[tuple(r[k] for k in keys)]
        n = len(vals)
        assert r["total_closed_requests"] == n
        for q, col in QS:
            v = r[col]
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert lo < hi, "not a value of the group"
            assert any(abs(rank - q * n) <= 0.001 * n + 1 for rank in range(lo, hi + 1))


def test_approx_distinct_types_within_ten_percent(spark, sf01):
    silver = layers_for(spark, sf01).silver()
    exact = {(r["borough"], r["community_board"]): r["n"] for r in
             silver.where(F.col("borough").isNotNull()).groupBy("borough", "community_board")
             .agg(F.count_distinct("complaint_type").alias("n")).collect()}
    for r in checks.approx_unique_types_by_location(silver).collect():
        e = exact[(r["borough"], r["community_board"])]
        got = r["approx_unique_complaint_types"]
        assert got == e if e == 0 else abs(got - e) <= 0.1 * e
