"""Analytics over award history (one row per award version).

The current version of an award is its row with the greatest
``comp_lst_mdfd_ts``, ties to the greatest ``comp_stt_cd``.  All per-award
steps are aggregations keyed by award id (small groups); reports then group
by low-cardinality dimensions with partial aggregation.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import rules as R
from casework.functions.text import hours_between, none_label, trim_upper, utc_month
from casework.operators.latest import descending, latest_by
from casework.operators.timeline import max_before

AWARD = "sfdc_comp_typ_id"
MODIFIED = "comp_lst_mdfd_ts"
HISTORY_COLUMNS = [
    "sfdc_comp_typ_id",
    "sfdc_case_id",
    "case_nb",
    "pcid",
    "comp_typ_acct_nb",
    "comp_typ_ds",
    "comp_rsn_txt",
    "comp_stt_cd",
    "comp_amt",
    "curr_cd_txt",
    "sm_val_nb",
    "qty_nb",
    "chk_nb",
    "uuid_txt",
    "tkdc_nb",
    "gift_bskt_msg_txt",
    "comp_crtd_ts",
    "comp_lst_mdfd_ts",
]
STATUS_BUCKETS = {
    "requested": "REQUESTED",
    "in_progress": "IN-PROGRESS",
    "completed": "COMPLETED",
    "failed": "FAILED",
    "void": "VOID",
}


def current_versions(history: DataFrame, values: list[str], extra_order: list[str] | None = None) -> DataFrame:
    """Current version per award with ``values``, plus ``first_crtd_ts`` (least creation time)."""
    order = [MODIFIED, "comp_stt_cd", *(extra_order or [])]
    cols = [v for v in values if v not in (AWARD,)]
    return latest_by(history.where(F.col(AWARD).isNotNull()), [AWARD], order, cols, F.min("comp_crtd_ts").alias("first_crtd_ts"))


def reason_categories(history: DataFrame) -> DataFrame:
    counts = history.groupBy("comp_rsn_txt").agg(F.countDistinct(AWARD).alias("award_count"))
    return counts.select("comp_rsn_txt", R.reason_category("comp_rsn_txt").alias("category"), "award_count")


def award_fulfilment_status(history: DataFrame) -> DataFrame:
    cur = latest_by(history, [AWARD], [MODIFIED, "comp_stt_cd", "comp_typ_ds"], ["comp_typ_ds", "comp_stt_cd", "tkdc_nb", MODIFIED])
    return cur.select(
        AWARD,
        "comp_typ_ds",
        "comp_stt_cd",
        R.fulfilment_status("comp_typ_ds", "comp_stt_cd", "tkdc_nb").alias("stt_typ_cd"),
        F.col(MODIFIED).alias("stt_ts"),
    )


def compensation_amounts(history: DataFrame) -> DataFrame:
    rows = history.distinct()
    return rows.select(
        AWARD,
        MODIFIED,
        "comp_typ_ds",
        R.compensation_amount("comp_typ_ds", "comp_amt", "qty_nb", "gift_bskt_msg_txt").alias("amount"),
        R.compensation_currency("comp_typ_ds", "curr_cd_txt").alias("currency"),
        R.compensation_miles("comp_typ_ds", "sm_val_nb").alias("miles"),
    )


def compensation_type_codes(history: DataFrame) -> DataFrame:
    counts = history.groupBy("comp_typ_ds").agg(F.count(F.lit(1)).alias("version_rows"))
    return counts.select("comp_typ_ds", R.compensation_type("comp_typ_ds").alias("comp_typ_cd"), "version_rows")


def voucher_references(history: DataFrame) -> DataFrame:
    keys = history.select(AWARD, "comp_typ_ds", "uuid_txt", "chk_nb").distinct()
    return keys.select(
        "*",
        R.voucher_number("comp_typ_ds", "uuid_txt").alias("emd_tkt_doc_nb"),
        R.transaction_reference("comp_typ_ds", "chk_nb", "uuid_txt").alias("trns_rfrn_cd"),
    )


def monthly_compensation_totals(history: DataFrame) -> DataFrame:
    cur = current_versions(history, ["comp_typ_ds", "curr_cd_txt", "comp_amt", "sm_val_nb"])
    dims = cur.select(
        utc_month("first_crtd_ts").alias("month"),
        none_label(R.compensation_type("comp_typ_ds")).alias("comp_typ_cd"),
        none_label(trim_upper("curr_cd_txt")).alias("currency"),
        "comp_amt",
        "sm_val_nb",
    )
    return dims.groupBy("month", "comp_typ_cd", "currency").agg(
        F.count(F.lit(1)).alias("awards"),
        F.sum("comp_amt").cast("decimal(28,2)").alias("total_amt"),
        F.sum("sm_val_nb").cast("bigint").alias("total_miles"),
    )


def compensation_cube(history: DataFrame) -> DataFrame:
    cur = latest_by(history, [AWARD], [MODIFIED, "comp_stt_cd"], ["comp_rsn_txt", "comp_typ_ds", "curr_cd_txt", "comp_amt"])
    dims = cur.select(
        none_label("comp_rsn_txt").alias("reason"),
        none_label("comp_typ_ds").alias("type"),
        none_label(trim_upper("curr_cd_txt")).alias("currency"),
        "comp_amt",
    )
    return dims.cube("reason", "type", "currency").agg(
        F.count(F.lit(1)).alias("awards"),
        F.coalesce(F.sum("comp_amt"), F.lit(0)).cast("decimal(28,2)").alias("total_amt"),
    )


def status_pivot_by_type(history: DataFrame) -> DataFrame:
    cur = latest_by(history, [AWARD], [MODIFIED, "comp_stt_cd"], ["comp_typ_ds", "comp_stt_cd"])
    s = trim_upper("comp_stt_cd")
    known = list(STATUS_BUCKETS.values())
    aggs = [F.count(F.when(s == v, 1)).alias(k) for k, v in STATUS_BUCKETS.items()]
    aggs.append(F.count(F.when(~F.coalesce(s.isin(known), F.lit(False)), 1)).alias("other"))
    return cur.groupBy(none_label("comp_typ_ds").alias("comp_typ_ds")).agg(*aggs)


def top_reasons_per_month(history: DataFrame, top: int = 3) -> DataFrame:
    first = F.min("comp_crtd_ts").alias("first_crtd_ts")
    awards = history.where(F.col(AWARD).isNotNull())
    per_award = latest_by(awards, [AWARD], [MODIFIED, "comp_rsn_txt"], ["comp_rsn_txt"], first).where(F.col("comp_rsn_txt").isNotNull())
    counts = per_award.groupBy(utc_month("first_crtd_ts").alias("month"), F.col("comp_rsn_txt").alias("reason")).agg(
        F.count(F.lit(1)).alias("awards")
    )
    # One row per (month, reason): a handful of rows per month, so ranking per month is cheap.
    w = Window.partitionBy("month").orderBy(F.desc("awards"), F.asc("reason"))
    ranked = counts.select("*", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "reason", "awards")


def customer_compensation_summary(history: DataFrame) -> DataFrame:
    cur = latest_by(history, [AWARD], [MODIFIED, "comp_stt_cd"], ["pcid", "sfdc_case_id", "comp_stt_cd", "curr_cd_txt", "comp_amt", "sm_val_nb"])
    paid = trim_upper("comp_stt_cd") == "COMPLETED"
    rows = cur.where(F.col("pcid").isNotNull()).select(
        "pcid", none_label(trim_upper("curr_cd_txt")).alias("currency"), "sfdc_case_id", paid.alias("paid"), "comp_amt", "sm_val_nb"
    )
    return rows.groupBy("pcid", "currency").agg(
        F.countDistinct("sfdc_case_id").alias("cases"),
        F.count(F.lit(1)).alias("awards"),
        F.count(F.when(F.col("paid"), 1)).alias("paid_awards"),
        F.coalesce(F.sum(F.when(F.col("paid"), F.col("comp_amt"))), F.lit(0)).cast("decimal(28,2)").alias("paid_amt"),
        F.coalesce(F.sum(F.when(F.col("paid"), F.col("sm_val_nb"))), F.lit(0)).cast("bigint").alias("paid_miles"),
    )


def award_status_transitions(history: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Status changes per award, consecutive repeats collapsed, with hours spent in the previous status.

    Each version is compared with the previous one in (time, status) order;
    the previous row comes from :func:`max_before` over (award, time bucket)
    windows, so one award with a very long history is still spread out.
    """
    rows = history.select(AWARD, MODIFIED, trim_upper("comp_stt_cd").alias("s")).distinct()
    t_us = F.unix_micros(MODIFIED)
    bucket = F.floor(t_us / F.lit(bucket_days * 86_400_000_000))
    order = [F.col(MODIFIED), F.col("s").asc_nulls_first()]
    point = F.struct(t_us.alias("t"), F.col("s").alias("s"))
    with_prev = max_before(rows, AWARD, bucket, order, point)
    kept = with_prev.where(F.col("before").isNull() | ~F.col("s").eqNullSafe(F.col("before.s"))).drop("before")
    steps = max_before(kept, AWARD, bucket, order, point)
    return steps.where(F.col("before").isNotNull()).select(
        AWARD,
        F.col("before.s").alias("from_status"),
        F.col("s").alias("to_status"),
        F.col(MODIFIED).alias("changed_ts"),
        ((t_us - F.col("before.t")).cast("double") / F.lit(3_600_000_000.0)).alias("hours_in_from"),
    )


def fulfilment_backlog(history: DataFrame, as_of: str = "2026-01-01T00:00:00Z", min_days: int = 30) -> DataFrame:
    as_of_ts = F.to_timestamp(F.lit(as_of), "yyyy-MM-dd'T'HH:mm:ssX")
    seen = history.where(F.col(MODIFIED) <= as_of_ts)
    cur = current_versions(seen, ["pcid", "comp_typ_ds", "comp_stt_cd"])
    s = trim_upper("comp_stt_cd")
    age = F.unix_micros(as_of_ts) - F.unix_micros("first_crtd_ts")
    day = 86_400_000_000
    return cur.where(s.isin("REQUESTED", "IN-PROGRESS") & (age > F.lit(min_days * day))).select(
        AWARD, "pcid", "comp_typ_ds", s.alias("status"), F.floor(age / F.lit(day)).cast("int").alias("open_days")
    )


def approx_award_amount_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of award amounts per type and currency (mergeable sketches)."""
    awards = latest_by(history, [AWARD], [MODIFIED, "comp_stt_cd"], ["comp_typ_ds", "curr_cd_txt"], F.collect_set("comp_amt").alias("amounts"))
    rows = awards.select(
        none_label("comp_typ_ds").alias("comp_typ_ds"), none_label(trim_upper("curr_cd_txt")).alias("currency"), F.explode("amounts").alias("comp_amt")
    )
    q = F.percentile_approx("comp_amt", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("comp_typ_ds", "currency").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "comp_typ_ds",
        "currency",
        "n",
        *[F.col("q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_time_to_fulfil(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    completed = trim_upper("comp_stt_cd") == "COMPLETED"
    first_completion = F.when(completed, F.struct(descending(F.col(MODIFIED)).alias("t"), F.col("comp_typ_ds").alias("ds"), F.col(MODIFIED).alias("ts")))
    per_award = history.groupBy(AWARD).agg(F.min("comp_crtd_ts").alias("created"), F.max(first_completion).alias("c"))
    done = per_award.where(F.col("c").isNotNull()).select(
        F.col("c.ds").alias("comp_typ_ds"), hours_between(F.col("c.ts"), F.col("created")).alias("hours")
    )
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    out = done.groupBy("comp_typ_ds").agg(F.count(F.lit(1)).alias("completed_awards"), q.alias("q"))
    return out.select("comp_typ_ds", "completed_awards", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))


def status_paths(history: DataFrame, support: float = 0.01, longest: int = 5) -> DataFrame:
    """Sequences of statuses that at least a share ``support`` of all awards went through, in this order.

    Other statuses may lie between.  Returns path (joined by '>'), steps, awards and support.  An award's
    distinct versions count in order of their time; of versions at one time, the status decides.
    """
    version = F.struct(F.col(MODIFIED).alias("at"), trim_upper("comp_stt_cd").alias("status"))
    known = history.where(F.col("comp_stt_cd").isNotNull()).groupBy(AWARD).agg(F.array_sort(F.collect_set(version)).alias("seen"))
    # One row per distinct course would lose the counts that the miner needs, so awards stay rows.
    courses = known.select(F.transform("seen", lambda x: F.array(x["status"])).alias("sequence")).checkpoint()
    awards = courses.count()
    if not awards:
        return courses.select(F.lit("").alias("path"), F.lit(0).alias("steps"), F.lit(0).cast("long").alias("awards"), F.lit(0.0).alias("support"))
    found = PrefixSpan(minSupport=support, maxPatternLength=longest).findFrequentSequentialPatterns(courses)
    return found.select(
        F.array_join(F.flatten("sequence"), ">").alias("path"), F.size("sequence").alias("steps"), F.col("freq").alias("awards"), (F.col("freq") / awards).alias("support")
    )
