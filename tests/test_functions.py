from pyspark.sql import functions as F

from civicflow.config import COMPLAINT_KEYWORDS
from civicflow.functions import (
    classify_keywords, collapse_upper, leading_int, mean_of_rounded, parse_wall_clock, response_bucket,
    round_half_away, strip_text, surrogate_key,
)


def test_surrogate_key_writes_null_as_token(spark):
    row = spark.sql("select 'A' a, cast(null as string) b").select(surrogate_key("a", "b")).first()
    assert row[0] == "241e43d0aad759354762dac9356ef920"


def test_response_buckets_are_inclusive_upper_bounds(spark):
    df = spark.createDataFrame([(h,) for h in (24.0, 72.0, 72.01, 720.0, 720.01, None)], "h double")
    got = [r[0] for r in df.select(response_bucket(F.col("h"))).collect()]
    assert got == ["SAME_DAY", "WITHIN_3_DAYS", "WITHIN_1_WEEK", "WITHIN_1_MONTH", "OVER_1_MONTH", None]


def test_keyword_categories_match_substrings_in_order(spark):
    df = spark.createDataFrame([("NOISE - PARK",), ("STREET SIGN",), ("TAXI",), ("heat/hot water",)], "t string")
    got = [r[0] for r in df.select(classify_keywords(F.col("t"), COMPLAINT_KEYWORDS)).collect()]
    assert got == ["Noise", "Parks & Trees", "Other", "Housing - Heat & Water"]


def test_leading_int(spark):
    df = spark.createDataFrame([("07 MANHATTAN",), ("0 Unspecified",), ("Unspecified BRONX",), (None,)], "c string")
    assert [r[0] for r in df.select(leading_int(F.col("c"))).collect()] == [7, 0, None, None]


def test_wall_clock_parsing_drops_offsets_and_rejects_junk(spark):
    texts = ["2024-01-05T10:00:00-05:00", "2024-01-05 10:00:00.1234567", "junk", "2024-02-30T00:00:00",
             "2024-01-05T10:00:00Z", "2024-01-05", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_wall_clock(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    assert got == ["2024-01-05 10:00:00.000000", "2024-01-05 10:00:00.123456", None, None,
                   "2024-01-05 10:00:00.000000", None, None]


def test_rounding_is_half_away_from_zero_on_the_double(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (1.005,)], "x double")
    whole = [r[0] for r in df.select(round_half_away(F.col("x"), 0)).collect()]
    cents = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert whole[:2] == [3.0, -3.0]
    # 1.005 is stored just below 1.005, so it rounds down.
    assert cents[2:] == [0.13, 1.0]


def test_text_cleaning_handles_unicode_blanks(spark):
    df = spark.createDataFrame([("\tnoise   residential ",), ("   ",), (" Brooklyn ",)], "t string")
    got = [tuple(r) for r in df.select(collapse_upper(F.col("t")), strip_text(F.col("t"))).collect()]
    assert got == [("NOISE RESIDENTIAL", "noise   residential"), (None, None), ("BROOKLYN", "Brooklyn")]


def test_mean_of_rounded_values_is_exact(spark):
    df = spark.createDataFrame([(1.1,), (1.2,)], "x double")
    assert df.agg(mean_of_rounded(F.col("x"), 1)).first()[0] == 1.2
