"""Analytics over feedback history (one row per feedback record and flight leg)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.text import strip_leading_zeros, trim_upper, utc_date, utc_month
from casework.operators.timeline import episodes, max_in_window

FEEDBACK = "sfdc_case_fdbk_id"
LEG_COLUMNS = ["flightnum", "flightorigindate", "scheduledoriginairportcode", "scheduleddestinationairportcode"]
# Keys of one leg object in the rolled-up JSON, in output order.
LEG_JSON_KEYS = ["flightNum", "flightOriginDate", "scheduledOriginAirportCode", "scheduledDestinationAirportCode"]


def flight_date(text: Column | str) -> Column:
    """A flight date written 'yyyy-MM-dd' or 'MM/dd/yyyy'; NULL otherwise."""
    s = F.col(text) if isinstance(text, str) else text
    iso = F.try_to_timestamp(F.concat(s, F.lit("T00:00:00Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    us = F.try_to_timestamp(F.concat(s, F.lit(" 00:00:00Z")), F.lit("MM/dd/yyyy HH:mm:ssX"))
    return utc_date(
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), iso).when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), us)
    )


def customer_cases(feedback: DataFrame) -> DataFrame:
    """(pcid, sfdc_case_id, t): each customer's feedback cases at their first feedback time."""
    rows = feedback.where(F.col("pcid").isNotNull() & F.col("sfdc_case_id").isNotNull())
    return rows.groupBy("pcid", "sfdc_case_id").agg(F.min("fdbk_crtd_ts").alias("t"))


def repeat_complainants(feedback: DataFrame, window_days: int = 30, min_cases: int = 3) -> DataFrame:
    m = max_in_window(customer_cases(feedback), "pcid", "t", window_days)
    return m.where(F.col("max_count") >= min_cases).select(
        "pcid",
        F.col("max_count").alias("max_cases_30d"),
        "first_window_start",
        F.col("total").alias("total_cases"),
    )


def customer_case_episodes(feedback: DataFrame, quiet_days: int = 14) -> DataFrame:
    e = episodes(customer_cases(feedback), "pcid", "t", quiet_days * 86_400)
    return e.select("pcid", "episode_no", "start_ts", "end_ts", F.col("events").alias("cases"))


def flight_complaint_counts(feedback: DataFrame) -> DataFrame:
    rows = feedback.select(
        strip_leading_zeros("flightnum").alias("flight_num"),
        flight_date("flightorigindate").alias("flight_date"),
        FEEDBACK,
        "sfdc_case_id",
        "pcid",
    ).where(F.col("flight_num").isNotNull() & F.col("flight_date").isNotNull())
    return rows.groupBy("flight_num", "flight_date").agg(
        F.countDistinct(FEEDBACK).alias("feedback_count"),
        F.countDistinct("sfdc_case_id").alias("case_count"),
        F.countDistinct("pcid").alias("customer_count"),
    )


def top_routes_by_feedback(feedback: DataFrame, top: int = 20) -> DataFrame:
    routes = feedback.select(
        trim_upper("scheduledoriginairportcode").alias("origin"),
        trim_upper("scheduleddestinationairportcode").alias("destination"),
        FEEDBACK,
    ).where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    counts = routes.groupBy("origin", "destination").agg(F.countDistinct(FEEDBACK).alias("feedback_count"))
    ordered = counts.orderBy(F.desc("feedback_count"), "origin", "destination").limit(top)
    # At most ``top`` rows remain; numbering them needs no distributed sort.
    w = Window.orderBy(F.desc("feedback_count"), "origin", "destination")
    return ordered.select(F.row_number().over(w).alias("rank"), "origin", "destination", "feedback_count")


def complaint_code_pairs(feedback: DataFrame) -> DataFrame:
    """Co-occurrence of complaint codes on one feedback record, with per-code record counts.

    A record's code set is small (its own codes), so pairs are generated
    inside the row from the collected set; only the pair and code counts
    shuffle, with partial aggregation.
    """
    codes = feedback.select(FEEDBACK, F.explode("complaintcodes").alias("code")).select(
        FEEDBACK, trim_upper("code").alias("code")
    ).where(F.col("code").isNotNull() & (F.col("code") != ""))
    sets = codes.groupBy(FEEDBACK).agg(F.array_sort(F.collect_set("code")).alias("codes"))
    pairs = sets.select(
        F.explode(
            F.filter(
                F.flatten(F.transform("codes", lambda a: F.transform("codes", lambda b: F.struct(a.alias("code_a"), b.alias("code_b"))))),
                lambda p: p["code_a"] < p["code_b"],
            )
        ).alias("p")
    )
    together = pairs.groupBy(F.col("p.code_a").alias("code_a"), F.col("p.code_b").alias("code_b")).agg(
        F.count(F.lit(1)).alias("together")
    )
    per_code = sets.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    a = per_code.select(F.col("code").alias("code_a"), F.col("n").alias("a_count"))
    b = per_code.select(F.col("code").alias("code_b"), F.col("n").alias("b_count"))
    return together.join(a, "code_a").join(b, "code_b").select("code_a", "code_b", "together", "a_count", "b_count")


def case_leg_itineraries(feedback: DataFrame) -> DataFrame:
    """Each case's distinct feedback legs in flight order as 'ORIG-DEST>ORIG-DEST'."""
    legs = feedback.where(
        F.col("sfdc_case_id").isNotNull()
        & F.col("flightorigindate").rlike(r"^\d{4}-\d{2}-\d{2}$")
        & F.col("scheduledoriginairportcode").isNotNull()
        & F.col("scheduleddestinationairportcode").isNotNull()
    ).select(
        "sfdc_case_id",
        F.struct(
            F.col("flightorigindate").alias("d"),
            strip_leading_zeros("flightnum").alias("f"),
            trim_upper("scheduledoriginairportcode").alias("o"),
            trim_upper("scheduleddestinationairportcode").alias("x"),
        ).alias("leg"),
    ).distinct()
    # A case holds a handful of legs, so its list is small.
    per_case = legs.groupBy("sfdc_case_id").agg(F.array_sort(F.collect_list("leg")).alias("legs"))
    return per_case.select(
        "sfdc_case_id",
        F.size("legs").cast("int").alias("leg_count"),
        F.array_join(F.transform("legs", lambda g: F.concat(g["o"], F.lit("-"), g["x"])), ">").alias("itinerary"),
        flight_date(F.col("legs")[0]["d"]).alias("first_flight_date"),
    )


def approx_monthly_complainants(feedback: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = feedback.where(F.col("pcid").isNotNull()).select(utc_month("fdbk_crtd_ts").alias("month"), "pcid")
    return rows.groupBy("month").agg(F.approx_count_distinct("pcid", rsd).cast("double").alias("approx_customers"))


def daily_complainants(feedback: DataFrame, log2_registers: int = 14) -> DataFrame:
    """A sketch of each day's distinct complaining customers: a few kilobytes, whatever their number."""
    rows = feedback.where(F.col("pcid").isNotNull()).select(utc_date("fdbk_crtd_ts").alias("day"), "pcid")
    return rows.groupBy("day").agg(F.hll_sketch_agg("pcid", log2_registers).alias("customers"))


def complainants_between(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (first_day, last_day) with the approximate number of distinct customers in each, from daily sketches.

    The error is about 1 % with 2**14 registers.  A period without feedback has 0.
    """
    within = F.col("day").between(F.col("first_day"), F.col("last_day"))
    merged = periods.distinct().join(sketches, within, "left").groupBy("first_day", "last_day")
    return merged.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("customers"))


def leg_struct() -> Column:
    """The four leg fields as a struct with the rolled-up JSON key names."""
    return F.struct(*[F.col(c).alias(k) for c, k in zip(LEG_COLUMNS, LEG_JSON_KEYS)])


def legs_json(legs: Column | str) -> Column:
    """Compact JSON text of an array of leg structs; NULL fields are left out, non-ASCII is kept."""
    return F.to_json(F.col(legs) if isinstance(legs, str) else legs)


def rollup_flight_legs(feedback: DataFrame) -> DataFrame:
    """One compact JSON array of legs per case id, legs sorted, repeats kept, NULL keys omitted.

    NULL case ids form one group.  ``collect_list`` is partially aggregated on
    each task; the list of one case is bounded by that case's feedback legs.
    """
    grouped = feedback.groupBy(F.col("sfdc_case_id").alias("fl_sfdc_case_id")).agg(
        F.sort_array(F.collect_list(leg_struct())).alias("legs")
    )
    return grouped.select("fl_sfdc_case_id", legs_json("legs").alias("compensationflightlegs_str"))


def feedback_without_case_file(feedback: DataFrame, known_cases: DataFrame) -> DataFrame:
    """Feedback cases whose id never arrived in a case file (``known_cases`` has case_id)."""
    rows = feedback.where(F.col("sfdc_case_id").isNotNull())
    missing = rows.join(known_cases, rows["sfdc_case_id"] == known_cases["case_id"], "left_anti")
    return missing.groupBy("sfdc_case_id").agg(
        F.countDistinct(FEEDBACK).alias("feedback_count"),
        F.count(F.lit(1)).alias("leg_rows"),
        F.min("fdbk_crtd_ts").alias("first_fdbk_ts"),
    )
