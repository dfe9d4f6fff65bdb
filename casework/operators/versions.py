"""Versions, resends and late arrivals of case files.

Cases are re-sent as newer versions, files are re-sent byte for byte and some
land late.  These operators find those situations and keep the latest version
of each case and award, as aggregations keyed by case or award id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.text import parse_utc, trim_upper
from casework.operators.latest import latest_by
from casework.operators.timeline import max_before
from casework.sources.documents import parse_documents

DAY_SECONDS = 86_400


def body_digest(body: str = "body"):
    """SHA-256 of the body text: equal digests mean byte-identical bodies, without shuffling bodies."""
    return F.sha2(F.col(body), 256)


def duplicate_case_files(files: DataFrame) -> DataFrame:
    """Bodies that occur in two or more files, with the first and last copy."""
    keyed = files.select(body_digest().alias("digest"), F.length("body").alias("len"), "doc_seq", "arrived_ts")
    first = F.min(F.struct("doc_seq", "arrived_ts"))
    last = F.max(F.struct("doc_seq", "arrived_ts"))
    groups = keyed.groupBy("digest", "len").agg(F.count(F.lit(1)).alias("copies"), first.alias("f"), last.alias("l"))
    return groups.where(F.col("copies") >= 2).select(
        F.col("f.doc_seq").alias("first_doc_seq"),
        "copies",
        F.col("l.doc_seq").alias("last_doc_seq"),
        F.col("f.arrived_ts").alias("first_arrived_ts"),
        F.col("l.arrived_ts").alias("last_arrived_ts"),
    )


def late_case_files(files: DataFrame, max_lag_seconds: int = DAY_SECONDS) -> DataFrame:
    """Files that landed more than ``max_lag_seconds`` after the newest case update they carry.

    The newest update is computed inside each row from the parsed documents,
    so no shuffle is needed.
    """
    docs = parse_documents(F.col("body"), ["persistentCustomerId"], ["customerCaseAgent"])
    updates = F.transform(
        F.filter(docs, lambda d: d.isNotNull()),
        lambda d: parse_utc(d["customerCaseSummary"]["customerCase"]["customerCaseAgent"]["recordLastUpdatedUtcTs"]),
    )
    rows = files.select("doc_seq", "file_name", "arrived_ts", F.array_max(updates).alias("newest_update"))
    lag = F.unix_micros("arrived_ts") - F.unix_micros("newest_update")
    return rows.where(F.col("newest_update").isNotNull() & (lag > F.lit(max_lag_seconds * 1_000_000))).select(
        "doc_seq", "file_name", "arrived_ts", "newest_update", F.floor(lag / F.lit(3_600_000_000)).cast("bigint").alias("lag_hours")
    )


def case_versions(objs: DataFrame) -> DataFrame:
    """One row per case object with a case id: doc_seq, elem_pos, case id, parsed version time, status, awards."""
    awards = F.col("customer_case.customerCaseCompensation")
    return objs.where(F.col("customer_case.customerCaseAgent.recordId").isNotNull()).select(
        F.col("customer_case.customerCaseAgent.recordId").alias("case_sfdc_case_id"),
        "doc_seq",
        "elem_pos",
        parse_utc(F.col("customer_case.customerCaseAgent.recordLastUpdatedUtcTs")).alias("version_ts"),
        F.col("customer_case.caseStatusCode").alias("case_stt_nm"),
        F.coalesce(F.size(F.filter(awards, lambda a: a.isNotNull())), F.lit(0)).cast("int").alias("award_count"),
    )


def version_order():
    """Latest version first: a time beats no time, later time, greater doc_seq, lower position."""
    return [F.col("version_ts").isNotNull(), F.col("version_ts"), F.col("doc_seq"), -F.col("elem_pos")]


def case_current_version(versions: DataFrame) -> DataFrame:
    """Latest version per case id, plus how many case objects carried the id (an aggregation)."""
    cur = latest_by(versions, ["case_sfdc_case_id"], version_order(), ["doc_seq", "elem_pos", "version_ts", "case_stt_nm", "award_count"])
    seen = versions.groupBy("case_sfdc_case_id").agg(F.count(F.lit(1)).alias("versions_seen"))
    return cur.join(seen, "case_sfdc_case_id")


def out_of_order_versions(versions: DataFrame, seq_bucket: int = 1_000_000) -> DataFrame:
    """Cases where a strictly newer version arrived (smaller doc_seq) before an older one.

    A version is out of order when some version with a smaller doc_seq has a
    later time: the greatest time among strictly earlier arrivals exceeds its
    own.  That running maximum is computed per (case, doc_seq range), so a
    case with a great many versions is spread over several tasks.
    """
    timed = versions.where(F.col("version_ts").isNotNull()).select(
        "case_sfdc_case_id", "doc_seq", F.unix_micros("version_ts").alias("t")
    )
    flagged = max_before(
        timed,
        "case_sfdc_case_id",
        F.floor(F.col("doc_seq") / F.lit(seq_bucket)),
        [F.col("doc_seq")],
        F.col("t"),
        strictly_earlier_by="doc_seq",
    )
    newest = F.max(F.struct(F.col("t"), (-F.col("doc_seq")).alias("neg_seq")))
    per_case = flagged.groupBy("case_sfdc_case_id").agg(
        F.max(F.coalesce(F.col("before") > F.col("t"), F.lit(False))).alias("inverted"),
        newest.alias("n"),
        F.max("doc_seq").alias("last"),
    )
    return per_case.where("inverted").select(
        "case_sfdc_case_id", (-F.col("n.neg_seq")).alias("newest_doc_seq"), F.col("last").alias("last_arrived_doc_seq")
    )


# ------------------------------------------------------------------- awards

AWARD_STATE_ORDER = ["comp_lst_mdfd_ts", "comp_stt_cd", "curr_cd_txt", "comp_amt"]
AWARD_STATE_VALUES = ["sfdc_case_id", "pcid", "comp_typ_ds", "comp_stt_cd", "comp_amt", "curr_cd_txt", "sm_val_nb", "comp_lst_mdfd_ts"]
AWARD_STATE_COLUMNS = ["sfdc_comp_typ_id", *AWARD_STATE_VALUES, "first_crtd_ts", "version_count"]


def award_state(versions: DataFrame) -> DataFrame:
    """Award state from distinct award versions: current version, first creation time, version count."""
    order = [F.col(c) for c in AWARD_STATE_ORDER]
    cur = latest_by(versions, ["sfdc_comp_typ_id"], order, AWARD_STATE_VALUES)
    agg = versions.groupBy("sfdc_comp_typ_id").agg(
        F.min("comp_crtd_ts").alias("first_crtd_ts"), F.count(F.lit(1)).alias("version_count")
    )
    return cur.join(agg, "sfdc_comp_typ_id").select(*AWARD_STATE_COLUMNS)


def file_award_candidates(objs: DataFrame) -> DataFrame:
    """Award elements of case files: award id, status, parsed update time, doc_seq."""
    a = objs.select("doc_seq", F.explode("customer_case.customerCaseCompensation").alias("a")).where(F.col("a").isNotNull())
    return a.select(
        F.col("a.customerCaseAgent.recordId").alias("sfdc_comp_typ_id"),
        F.col("a.statusCode").alias("comp_stt_cd"),
        parse_utc(F.col("a.customerCaseAgent.recordLastUpdatedUtcTs")).alias("state_ts"),
        "doc_seq",
    )


def award_state_candidates(history: DataFrame, objs: DataFrame) -> DataFrame:
    hist = history.select(
        "sfdc_comp_typ_id", "comp_stt_cd", F.col("comp_lst_mdfd_ts").alias("state_ts"), F.lit("history").alias("source")
    )
    files = file_award_candidates(objs).select("sfdc_comp_typ_id", "comp_stt_cd", "state_ts", F.lit("file").alias("source"))
    both = hist.unionByName(files)
    return both.where(F.col("sfdc_comp_typ_id").isNotNull() & F.col("state_ts").isNotNull())


def combine_award_candidates(rows: DataFrame) -> DataFrame:
    """Latest candidate per award; ties prefer a case file, then the greatest status."""
    order = [F.col("state_ts"), (F.col("source") == "file"), F.col("comp_stt_cd")]
    return latest_by(rows, ["sfdc_comp_typ_id"], order, ["comp_stt_cd", "state_ts", "source"])


def award_reconciliation(history: DataFrame, objs: DataFrame) -> DataFrame:
    hist = latest_by(history, ["sfdc_comp_typ_id"], ["comp_lst_mdfd_ts", "comp_stt_cd"], ["comp_stt_cd"]).withColumnRenamed(
        "comp_stt_cd", "hist_status"
    )
    files = file_award_candidates(objs).where(F.col("sfdc_comp_typ_id").isNotNull())
    file_side = latest_by(files, ["sfdc_comp_typ_id"], ["state_ts", "doc_seq", "comp_stt_cd"], ["comp_stt_cd"]).withColumnRenamed(
        "comp_stt_cd", "file_status"
    )
    hist = hist.withColumn("in_hist", F.lit(True))
    file_side = file_side.withColumn("in_files", F.lit(True))
    j = hist.join(file_side, "sfdc_comp_typ_id", "full_outer")
    same = trim_upper("hist_status").eqNullSafe(trim_upper("file_status"))
    finding = (
        F.when(F.col("in_files").isNull(), F.lit("only_history"))
        .when(F.col("in_hist").isNull(), F.lit("only_files"))
        .when(~same, F.lit("status_differs"))
    )
    return j.select("sfdc_comp_typ_id", "hist_status", "file_status", finding.alias("finding")).where(
        F.col("finding").isNotNull()
    )


# ------------------------------------------------------------ risk and ids

RISK_FLAGS = {"fraud": "fraud", "noFly": "noFly", "excessiveCompensation": "excessiveCompensation"}


def flag_set(value) -> F.Column:
    return F.coalesce(F.lower(F.trim(value)).isin("true", "y"), F.lit(False))


def risk_flagged_recipients(objs: DataFrame) -> DataFrame:
    """Awards whose recipient account is flagged (fraud, no-fly, excessive compensation) in any file."""
    blocks = objs.select(
        F.col("customer.customerAgent.recordId").alias("acct"),
        F.array_compact(
            F.array(*[F.when(flag_set(F.col(f"customer.{field}")), F.lit(name)) for field, name in RISK_FLAGS.items()])
        ).alias("set_flags"),
    ).where(F.col("acct").isNotNull() & (F.size("set_flags") > 0))
    flagged = blocks.select("acct", F.explode("set_flags").alias("flag")).distinct()
    # At most three flags per account.
    per_acct = flagged.groupBy("acct").agg(F.array_sort(F.collect_list("flag")).alias("flags"))
    a = objs.select(
        F.col("customer_case.customerCaseAgent.recordId").alias("case_id"),
        F.explode("customer_case.customerCaseCompensation").alias("a"),
    ).where(F.col("a").isNotNull())
    awards = a.select(
        F.col("a.customerCaseAgent.recordId").alias("sfdc_comp_typ_id"),
        F.col("a.compensationCustomerId").alias("comp_typ_acct_nb"),
        "case_id",
    )
    hits = awards.join(per_acct, awards["comp_typ_acct_nb"] == per_acct["acct"])
    return hits.groupBy("sfdc_comp_typ_id", "comp_typ_acct_nb").agg(
        F.min("case_id").alias("case_sfdc_case_id"), F.first("flags").alias("flags")
    )
