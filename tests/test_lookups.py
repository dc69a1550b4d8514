"""Code maps of any size, joined as tables."""

from pyspark.sql import functions as F

from civicflow.config import DEFAULT_AS_OF, BusinessRules
from civicflow.operators.cleaning import clean_requests
from civicflow.plans import gold
from civicflow.sources.lookups import rules_from_lookups

from rows import bronze_df, bronze_row, ts

SCHEMA = "lookup_id long, map_name string, source_value string, target_value string"


def test_twenty_thousand_lookup_rows(spark):
    many = spark.range(20_000).select(
        "id", F.expr("case id % 3 when 0 then 'complaint_alias' when 1 then 'agency_category' else 'complaint_keyword' end"),
        F.expr("'SPELLING ' || id || '.'"), F.expr("'TYPE ' || id"))
    own = spark.createDataFrame([(30_000, "status_alias", "NEW", "OPEN"), (30_001, "status_alias", "NEW", "PENDING"),
                                 (30_002, "borough_valid", "QUEENS", "QUEENS")], SCHEMA)
    rules = rules_from_lookups(own.union(many))
    assert rules.lat_range == BusinessRules().lat_range
    rows = [bronze_row(unique_key=str(i), created_date=ts("2024-01-05 10:00:00"), complaint_type=f"spelling {i}.", agency=f"SPELLING {i}.",
                       status="new", borough=b) for i, b in ((0, "Queens"), (19_999, "Bronx"), (20_001, None))]
    silver = clean_requests(bronze_df(spark, rows), rules, DEFAULT_AS_OF)
    got = {r["unique_key"]: (r["complaint_type"], r["status"], r["borough"]) for r in silver.collect()}
    assert got == {"0": ("TYPE 0", "PENDING", "QUEENS"), "19999": ("SPELLING 19999.", "PENDING", None), "20001": ("SPELLING 20001.", "PENDING", None)}
    assert {r["agency"]: r["agency_category"] for r in gold.dim_agency(silver, rules).collect()} == {
        "SPELLING 0.": "Other", "SPELLING 19999.": "TYPE 19999", "SPELLING 20001.": "Other"}
    types = spark.createDataFrame([("a SPELLING 2. b",), ("SPELLING 19997. SPELLING 8.",), ("x",)], "complaint_type string")
    assert {r["complaint_type"]: r["complaint_category"] for r in gold.dim_complaint_type(types, rules).collect()} == {
        "a SPELLING 2. b": "TYPE 2", "SPELLING 19997. SPELLING 8.": "TYPE 8", "x": "Other"}
