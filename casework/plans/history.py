"""Queries and jobs over the history extracts: awards, feedback, bookings and tickets.

Also the two history jobs: staging configured extracts as ORC folders, and
rolling feedback legs up into one JSON array per case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions import rules as R
from casework.operators import awards as A
from casework.operators import feedback as FB
from casework.operators import publish as P
from casework.operators.overrides import SETTLED_FROM, newest_overrides, newest_values, settlement
from casework.sources import sinks
from casework.sources.tables import read_table, table_path

HISTORY_TABLES = ["compensation_history", "feedback_history", "booking_history", "ticket_history"]

# Staged feedback extract: the six columns the flight-leg roll-up reads.
FEEDBACK_EXTRACT_COLUMNS = [
    "pcid",
    "sfdc_case_id",
    "flightnum",
    "flightorigindate",
    "scheduledoriginairportcode",
    "scheduleddestinationairportcode",
]

HISTORY_EVENT_COLUMNS = [
    "comp_evt_id", "sfdc_pnr_id", "pcid", "chnl_case_nb", "comp_rsn_txt", "comp_typ_cd", "comp_stt_typ_cd", "comp_stt_lts",
    "comp_amt", "comp_curr_cd", "comp_mi_ct", "rec_locr_id", "comp_flt_legs",
]


def history(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Scan the award history extract, keeping only ``columns`` when given."""
    return read_table(spark, tables_dir, "compensation_history", columns)


def feedback(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Scan the feedback history extract, keeping only ``columns`` when given."""
    return read_table(spark, tables_dir, "feedback_history", columns)


# ------------------------------------------------------------ award history


def reason_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award reasons with their published category and distinct award count."""
    return A.reason_categories(history(spark, tables_dir, ["sfdc_comp_typ_id", "comp_rsn_txt"]))


def award_fulfilment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fulfilment state and status time of each award's latest version."""
    cols = ["sfdc_comp_typ_id", "comp_typ_ds", "comp_stt_cd", "tkdc_nb", "comp_lst_mdfd_ts"]
    return A.award_fulfilment_status(history(spark, tables_dir, cols))


def compensation_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount, currency and miles of each distinct award version, normalised by type."""
    return A.compensation_amounts(history(spark, tables_dir))


def compensation_type_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award types with their published type code and number of version rows."""
    return A.compensation_type_codes(history(spark, tables_dir, ["comp_typ_ds"]))


def voucher_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voucher and transaction reference numbers per distinct award version keys."""
    return A.voucher_references(history(spark, tables_dir, ["sfdc_comp_typ_id", "comp_typ_ds", "uuid_txt", "chk_nb"]))


def monthly_compensation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current awards per creation month, published type and currency, with totals."""
    return A.monthly_compensation_totals(history(spark, tables_dir))


def compensation_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award counts and amounts over every reason x type x currency combination, subtotals included."""
    return A.compensation_cube(history(spark, tables_dir))


def status_pivot_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current award statuses pivoted into counts per award type."""
    return A.status_pivot_by_type(history(spark, tables_dir))


def top_reasons_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent award reasons per creation month."""
    return A.top_reasons_per_month(history(spark, tables_dir))


def customer_compensation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case owner and currency: cases, awards and what was paid."""
    return A.customer_compensation_summary(history(spark, tables_dir))


def award_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each award's status changes with the hours spent in the previous status."""
    return A.award_status_transitions(history(spark, tables_dir))


def fulfilment_backlog(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Awards still requested or in progress more than 30 days before ``as_of``."""
    return A.fulfilment_backlog(history(spark, tables_dir), as_of)


def approx_award_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 award amounts per type and currency."""
    return A.approx_award_amount_quantiles(history(spark, tables_dir))


def approx_time_to_fulfil(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p90 hours from award creation to completion per type."""
    return A.approx_time_to_fulfil(history(spark, tables_dir))


def award_status_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The courses that awards usually take through their statuses, with how many took each."""
    return A.status_paths(history(spark, tables_dir, ["sfdc_comp_typ_id", "comp_lst_mdfd_ts", "comp_stt_cd"]))


# --------------------------------------------------------- feedback history


def repeat_complainants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with feedback on three or more cases within some 30-day window."""
    return FB.repeat_complainants(feedback(spark, tables_dir, ["pcid", "sfdc_case_id", "fdbk_crtd_ts"]))


def customer_case_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's feedback cases grouped into episodes split by 14 quiet days."""
    return FB.customer_case_episodes(feedback(spark, tables_dir, ["pcid", "sfdc_case_id", "fdbk_crtd_ts"]))


def flight_complaint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feedback, case and customer counts per flight number and flight date."""
    cols = ["flightnum", "flightorigindate", "sfdc_case_fdbk_id", "sfdc_case_id", "pcid"]
    return FB.flight_complaint_counts(feedback(spark, tables_dir, cols))


def top_routes_by_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty airport pairs with the most feedback records."""
    cols = ["scheduledoriginairportcode", "scheduleddestinationairportcode", "sfdc_case_fdbk_id"]
    return FB.top_routes_by_feedback(feedback(spark, tables_dir, cols))


def complaint_code_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-occurring complaint code pairs per feedback record, with per-code counts."""
    return FB.complaint_code_pairs(feedback(spark, tables_dir, ["sfdc_case_fdbk_id", "complaintcodes"]))


def case_leg_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's distinct feedback legs in flight order as a route text."""
    return FB.case_leg_itineraries(feedback(spark, tables_dir, ["sfdc_case_id", *FB.LEG_COLUMNS]))


def approx_monthly_complainants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct complaining customers per month."""
    return FB.approx_monthly_complainants(feedback(spark, tables_dir, ["pcid", "fdbk_crtd_ts"]))


# ------------------------------------------------------------- history jobs


def complainants_by_period(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Approximate distinct complaining customers of each month, and of the quarter and the year that end with it.

    A customer of several months counts once in a year, so months can't be added up.  The daily sketches
    are kept as a table at ``target``; any other period is answered from it without reading the history.
    """
    path = target or sinks.work_dir(spark, "daily-complainants")
    FB.daily_complainants(feedback(spark, tables_dir, ["pcid", "fdbk_crtd_ts"])).write.mode("overwrite").parquet(path)
    sketches = spark.read.parquet(path)
    months = sketches.select(F.trunc("day", "month").alias("month")).distinct()
    lengths = F.explode(F.array(*map(F.lit, (1, 3, 12))))
    periods = months.select("month", lengths.alias("months")).select(
        F.add_months("month", 1 - F.col("months")).alias("first_day"), F.last_day("month").alias("last_day")
    )
    return FB.complainants_between(sketches, periods)


def register_history_views(spark: SparkSession, tables_dir: str) -> None:
    """Expose the history tables under their names for configured extract SQL."""
    for name in HISTORY_TABLES:
        spark.read.parquet(table_path(tables_dir, name)).createOrReplaceTempView(name)


def configured_extract(spark: SparkSession, extracts: dict[str, str], name: str, args: dict | None = None) -> DataFrame:
    """Run the extract SQL configured under ``name``, binding named parameters from ``args``."""
    if name not in extracts:
        raise KeyError(f"no extract configured under {name!r}")
    return spark.sql(extracts[name], args=args) if args else spark.sql(extracts[name])


def stage_history(spark: SparkSession, extracts: dict[str, str], destinations: dict[str, str]) -> None:
    """Write each configured extract as an ORC folder, replacing its earlier contents."""
    for name, path in destinations.items():
        sinks.write_orc(configured_extract(spark, extracts, name), path)


def extract_settings(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """The settings of the history extracts by name; of a name set several times, the last one counts."""
    rows = read_table(spark, tables_dir, "extract_settings").groupBy("setting_name").agg(F.max_by("setting_value", "setting_seq").alias("value"))
    return {row["setting_name"]: row["value"] for row in rows.toLocalIterator()}


def stage_history_extracts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, settings: dict[str, str] | None = None
) -> DataFrame:
    """Stage every configured extract under ``out_dir``; return the staged feedback extract.

    ``settings`` holds the SQL texts (``query1``, ``query2``, ...) and each one's folder (``path1``, ...);
    by default they come from the table ``extract_settings``.  The second extract is the feedback.
    """
    register_history_views(spark, tables_dir)
    settings = settings or extract_settings(spark, tables_dir)
    base = out_dir or sinks.work_dir(spark, "history-stage")
    destinations = {name: f"{base}/{settings[name.replace('query', 'path')]}" for name in settings if name.startswith("query")}
    stage_history(spark, settings, destinations)
    return spark.read.orc(destinations["query2"])


def configured_extract_query(spark: SparkSession, tables_dir: str, name: str = "query6") -> DataFrame:
    """Run a history extract by its name in the settings (default: awards of one status with their bookings)."""
    register_history_views(spark, tables_dir)
    return configured_extract(spark, extract_settings(spark, tables_dir), name)


def padded_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifth configured extract: awards as padded text records."""
    return configured_extract_query(spark, tables_dir, "query5")


def publish_history_events(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish every award of the history, once for each booking of its case, replacing the table at ``target``."""
    columns = ["pcid", "sfdc_case_id", "case_nb", "comp_rsn_txt", "sm_val_nb", *SETTLED_FROM]
    awards = newest_values(history(spark, tables_dir), columns).join(
        newest_overrides(read_table(spark, tables_dir, "award_overrides")), "sfdc_comp_typ_id", "left"
    )
    settled = settlement()
    events = awards.select(
        P.event_id("sfdc_comp_typ_id", P.DEFAULT_SOURCE_TAG).alias("comp_evt_id"),
        "sfdc_case_id",
        "pcid",
        F.col("case_nb").alias("chnl_case_nb"),
        R.reason_category("comp_rsn_txt").alias("comp_rsn_txt"),
        R.compensation_type("comp_typ_ds").alias("comp_typ_cd"),
        *(settled[name].alias(name) for name in ("comp_stt_typ_cd", "comp_stt_lts", "comp_amt", "comp_curr_cd")),
        R.compensation_miles("comp_typ_ds", "sm_val_nb").alias("comp_mi_ct"),
    )
    bookings = read_table(spark, tables_dir, "booking_history", ["sfdc_case_id", "sfdc_pnr_id", "pnr_rec_locr_id"]).distinct()
    legs = FB.rollup_flight_legs(feedback(spark, tables_dir, FEEDBACK_EXTRACT_COLUMNS).where("sfdc_case_id is not null"))
    legs = legs.select(F.col("fl_sfdc_case_id").alias("sfdc_case_id"), F.col("compensationflightlegs_str").alias("comp_flt_legs"))
    rows = events.join(bookings, "sfdc_case_id", "left").join(legs, "sfdc_case_id", "left")
    path = target or sinks.work_dir(spark, "published-history")
    sinks.overwrite_table(rows.withColumnRenamed("pnr_rec_locr_id", "rec_locr_id"), path, HISTORY_EVENT_COLUMNS)
    return spark.read.orc(path)


def rollup_legs(spark: SparkSession, staged_feedback: DataFrame, target: str) -> DataFrame:
    """Roll staged feedback legs up per case and overwrite the leg table at ``target``."""
    sinks.overwrite_table(FB.rollup_flight_legs(staged_feedback), target, ["fl_sfdc_case_id", "compensationflightlegs_str"])
    return spark.read.orc(target)


def rollup_flight_legs_from_table(spark: SparkSession, source_table: str, target: str) -> DataFrame:
    """Roll up the legs of a staged feedback catalog table and overwrite the leg table at ``target``."""
    from casework.sources.tables import scan_table

    return rollup_legs(spark, scan_table(spark, source_table, FEEDBACK_EXTRACT_COLUMNS), target)


def rollup_flight_legs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Roll feedback legs up per case into JSON text and overwrite the leg table."""
    staged = feedback(spark, tables_dir, FEEDBACK_EXTRACT_COLUMNS)
    return rollup_legs(spark, staged, target or sinks.work_dir(spark, "flight-legs"))


def feedback_without_case_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feedback cases in history that never arrived in a case file."""
    from casework.plans.cases import objects

    known = objects(spark, tables_dir, ["persistentCustomerId"], ["customerCaseAgent"]).select(
        F.col("customer_case.customerCaseAgent.recordId").alias("case_id")
    ).where(F.col("case_id").isNotNull()).distinct()
    cols = ["sfdc_case_id", "sfdc_case_fdbk_id", "fdbk_crtd_ts"]
    return FB.feedback_without_case_file(feedback(spark, tables_dir, cols), known)
