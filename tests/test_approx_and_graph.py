"""Approximate reports stay within their error bounds; clusters equal a brute-force union-find."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from casework.functions.text import trim_upper, utc_month
from casework.plans import history, versions


def test_monthly_complainants_within_five_percent(spark, sf_mid):
    got = {r["month"]: r["approx_customers"] for r in history.approx_monthly_complainants(spark, sf_mid).collect()}
    fb = spark.read.parquet(f"{sf_mid}/feedback_history.parquet").where(F.col("pcid").isNotNull())
    exact = {r[0]: r[1] for r in fb.groupBy(utc_month("fdbk_crtd_ts")).agg(F.countDistinct("pcid")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def rank_ok(values, q, got, n):
    values = sorted(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if abs(float(v) - float(got)) < 1e-4]
    return any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_amount_quantiles_within_rank_error(spark, sf_mid):
    h = spark.read.parquet(f"{sf_mid}/compensation_history.parquet")
    got = history.approx_award_amount_quantiles(spark, sf_mid).collect()
    latest = h.groupBy("sfdc_comp_typ_id").agg(F.max(F.struct("comp_lst_mdfd_ts", "comp_stt_cd", "comp_typ_ds", "curr_cd_txt")).alias("w"))
    pairs = h.where(F.col("comp_amt").isNotNull()).select("sfdc_comp_typ_id", "comp_amt").distinct().join(latest, "sfdc_comp_typ_id")
    groups = defaultdict(list)
    for r in pairs.select(F.coalesce("w.comp_typ_ds", F.lit("(none)")), F.coalesce(trim_upper("w.curr_cd_txt"), F.lit("(none)")), "comp_amt").collect():
        groups[(r[0], r[1])].append(r[2])
    assert {(r["comp_typ_ds"], r["currency"]) for r in got} == set(groups)
    for r in got:
        vals = groups[(r["comp_typ_ds"], r["currency"])]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(vals, q, r[col], len(vals)), (r, col)


def test_identity_clusters_match_union_find(spark, sf_mid):
    got = {r["node"]: (r["cluster_id"], r["cluster_size"]) for r in versions.customer_identity_clusters(spark, sf_mid).collect()}
    from casework.plans.cases import objects

    objs = objects(spark, sf_mid, ["persistentCustomerId", "customerAgent"], ["caseNum"])
    edges = [(r[0], r[1]) for r in objs.select("customer.persistentCustomerId", "customer.customerAgent.recordId").collect()]
    h = spark.read.parquet(f"{sf_mid}/compensation_history.parquet")
    edges += [(r[0], r[1]) for r in h.select("pcid", "comp_typ_acct_nb").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, a in edges:
        if p is None or a is None:
            continue
        rp, ra = find("P:" + p), find("A:" + a)
        if rp != ra:
            parent[max(rp, ra)] = min(rp, ra)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    assert got == want


def test_time_to_fulfil_within_rank_error(spark, sf_mid):
    h = spark.read.parquet(f"{sf_mid}/compensation_history.parquet").collect()
    created, completed = {}, {}
    for r in h:
        k = r["sfdc_comp_typ_id"]
        created[k] = min(created.get(k, r["comp_crtd_ts"]), r["comp_crtd_ts"])
        if r["comp_stt_cd"] is not None and r["comp_stt_cd"].strip().upper() == "COMPLETED":
            best = completed.get(k)
            cand = (r["comp_lst_mdfd_ts"], r["comp_typ_ds"])
            if best is None or cand[0] < best[0] or (cand[0] == best[0] and (cand[1] or "") > (best[1] or "")):
                completed[k] = cand
    groups = defaultdict(list)
    for k, (ts, kind) in completed.items():
        groups[kind].append((ts - created[k]).total_seconds() / 3600)
    got = history.approx_time_to_fulfil(spark, sf_mid).collect()
    assert {r["comp_typ_ds"] for r in got} == set(groups)
    for r in got:
        vals = groups[r["comp_typ_ds"]]
        assert r["completed_awards"] == len(vals)
        assert rank_ok([round(v, 6) for v in vals], 0.5, round(r["p50_hours"], 6), len(vals))
        assert rank_ok([round(v, 6) for v in vals], 0.9, round(r["p90_hours"], 6), len(vals))


def test_case_resolution_times_within_rank_error(spark, sf_mid):
    from casework.operators.reports import current_cases
    from casework.plans import reports
    from casework.plans.cases import objects

    cur = current_cases(objects(spark, sf_mid, ["persistentCustomerId"], reports.CASE_FIELDS)).collect()
    closed = defaultdict(list)
    open_cases, closed_cases = defaultdict(int), defaultdict(int)
    for r in cur:
        kind = r["case_typ_nm"] or "(none)"
        if r["closed"] is None:
            open_cases[kind] += 1
            continue
        closed_cases[kind] += 1
        if r["created"] is not None and r["closed"] >= r["created"]:  # others have no duration to rank
            closed[kind].append(round((r["closed"] - r["created"]).total_seconds() / 3600, 6))
    for r in reports.case_resolution_times(spark, sf_mid).collect():
        vals = closed[r["case_typ_nm"]]
        assert r["closed_cases"] == closed_cases[r["case_typ_nm"]] and r["open_cases"] == open_cases[r["case_typ_nm"]]
        if vals:
            assert rank_ok(vals, 0.5, round(r["p50_hours"], 6), len(vals))
            assert rank_ok(vals, 0.9, round(r["p90_hours"], 6), len(vals))


def test_components_of_a_long_chain_converge(spark):
    from casework.operators.graph import connected_components

    # made-up chain n0 - n1 - ... - n299 plus a separate pair
    names = [f"n{i:03d}" for i in range(300)]
    edges = [(a, b) for a, b in zip(names, names[1:])] + [("x1", "x2")]
    got = {r["node"]: (r["cluster_id"], r["cluster_size"]) for r in connected_components(spark.createDataFrame(edges, "src string, dst string"), max_rounds=30).collect()}
    assert all(got[n] == ("n000", 300) for n in names)
    assert got["x1"] == got["x2"] == ("x1", 2)
