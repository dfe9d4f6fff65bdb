"""Plan checks: no Python UDFs, no Cartesian products, pruned and filtered scans."""

import contextlib
import io

import pytest

from casework.plans import cases, history


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "fn",
    [cases.case_bookings, cases.compensation_recipients, cases.case_compensation_events, history.repeat_complainants,
     history.customer_case_episodes, history.complaint_code_pairs, history.monthly_compensation_totals],
)
def test_no_python_and_no_cartesian(spark, sf_small, fn):
    plan = plan_of(fn(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_history_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_of(history.top_routes_by_feedback(spark, sf_small))
    read = plan[plan.index("ReadSchema"):]
    assert "scheduledoriginairportcode" in read and "complaintcodes" not in read and "pcid" not in read


def test_case_file_scan_reads_no_unused_columns(spark, sf_small):
    plan = plan_of(cases.case_bookings(spark, sf_small))
    read = plan[plan.index("ReadSchema"):]
    assert "body" in read and "file_name" not in read and "arrived_ts" not in read


def test_backlog_filter_reaches_the_scan(spark, sf_small):
    plan = plan_of(history.fulfilment_backlog(spark, sf_small))
    assert "PushedFilters: [IsNotNull(comp_lst_mdfd_ts), LessThanOrEqual(comp_lst_mdfd_ts" in plan
