"""Business rules and time formatting as truth tables (values made up for the tests)."""

import decimal

from pyspark.sql import functions as F

from casework.functions import rules as R
from casework.functions.text import iso_timestamp, is_present, parse_utc, row_key


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_type_codes_exact_and_passthrough(spark):
    got = one_column(spark, ["ECV", "Check", "International Payment", " SkyMiles", "SkyMiles", "Gift Baskets", None], R.compensation_type)
    assert got == ["TCV", "Monetary", "International Payment", " SkyMiles", "Sky Miles", "Gift Basket", None]


def test_reason_categories_with_leading_spaces(spark):
    got = one_column(spark, [" EU", "EU", " IFE issues < 20", "Care & Assistance EU", None, "medical"], R.reason_category)
    assert got == ["EU Regulation", "Goodwill Gesture", "IFE Issue", "Care and Assistance EU", "Goodwill Gesture", "Goodwill Gesture"]


def test_fulfilment_status_table(spark):
    rows = [
        ("Check", "Completed", "", "FULFILLED"),
        ("Check", "Completed", None, "REQUESTED"),
        ("Gift Basket", "Completed", None, "FULFILLED"),
        ("Refunds", "Completed", None, "REQUESTED"),
        ("Flying Blue Miles", "Failed", None, "REQUESTED"),
        ("Sky Club Pass", "Failed", None, "REJECTED"),
        ("Wire Transfer", "Void", None, "VOIDED"),
        ("Check", "completed", "7", "REQUESTED"),
        (None, None, None, "REQUESTED"),
    ]
    df = spark.createDataFrame(rows, "t string, s string, doc string, want string")
    got = df.select(R.fulfilment_status("t", "s", "doc").alias("got"), "want").collect()
    assert all(r["got"] == r["want"] for r in got)


def test_amounts_tolerate_bad_text(spark):
    rows = [
        ("Inflight Coupons", None, "3", None, decimal.Decimal("30.00")),
        ("Sky Club Pass", None, " 2 ", None, decimal.Decimal("100.00")),
        ("Sky Club Pass", None, "two", None, decimal.Decimal("0.00")),
        ("Inflight Coupons", None, "", None, decimal.Decimal("0.00")),
        ("Gift Basket", decimal.Decimal("9.99"), None, "A lovely basket", None),
        ("Gift Basket", None, None, "45.50", decimal.Decimal("45.50")),
        ("Check", decimal.Decimal("12.34"), "x", None, decimal.Decimal("12.34")),
    ]
    df = spark.createDataFrame(rows, "t string, amt decimal(18,2), qty string, gift string, want decimal(18,2)")
    got = df.select(R.compensation_amount("t", "amt", "qty", "gift").alias("got"), "want").collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_currency_miles_and_references(spark):
    rows = [("Gift Card", "EUR", 5, "U1", "C1"), ("International Payment", "GBP", None, "U2", "C2"),
            (" SkyMiles", None, 900, "U3", "C3"), (" Flying Blue Miles", None, 800, "U4", "C4"),
            ("ECV", "USD", None, "U5", "C5"), ("Check", "USD", None, "U6", "C6"), ("Delta Choices", "USD", None, "U7", "C7")]
    df = spark.createDataFrame(rows, "t string, cur string, miles bigint, uuid string, chk string")
    got = df.select(
        R.compensation_currency("t", "cur"), R.compensation_miles("t", "miles"),
        R.voucher_number("t", "uuid"), R.transaction_reference("t", "chk", "uuid"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("", None, "", None), ("USD", None, "", None), (None, 900, "", None), (None, None, "", None),
        ("USD", None, "U5", None), ("USD", None, "", "C6"), ("", None, "", "U7"),
    ]


def test_loyalty_carrier_presence(spark):
    rows = [("SkyMiles", None), ("SkyMiles", "null"), ("SkyMiles", ""), ("SkyMiles", "7"), (" SkyMiles ", " null "), ("Cash", "7")]
    df = spark.createDataFrame(rows, "t string, m string")
    got = df.select(R.loyalty_carrier("t", "m", None), R.loyalty_account("t", "m", None), is_present("m")).collect()
    assert [tuple(r) for r in got] == [
        ("", None, False), ("", "null", False), ("DL", "", True), ("DL", "7", True), ("", " null ", False), ("", "", True),
    ]


def test_iso_timestamps_and_keys(spark):
    texts = ["2025-03-01T01:00:00.123Z", "2025-03-01 13:00:00", "2025-03-01T13:00:00+00:00", "2025-03-01T15:00:00+02:00",
             "2025-03-01", "", "not a date", "2025-13-40", None]
    got = one_column(spark, texts, iso_timestamp)
    assert got == ["2025-03-01T01:00:00.123Z", "2025-03-01T13:00:00.000Z", "2025-03-01T13:00:00.000Z",
                   "2025-03-01T13:00:00.000Z", "2025-03-01T00:00:00.000Z", None, None, None, None]
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    assert [r[0] for r in df.select(row_key("x", "y")).collect()] == ["a|b", None]


def test_time_parsing_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = one_column(spark, ["2025-07-01 23:30:00"], iso_timestamp)
        micros = spark.createDataFrame([("2025-07-01",)], "v string").select(F.unix_micros(parse_utc("v"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2025-07-01T23:30:00.000Z"]
    assert micros == 1751328000 * 1_000_000
