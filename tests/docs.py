"""Build small case-file tables from Python documents (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from casework.schema import CASE_FILE_COLUMNS

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def agent(record_id, updated="2025-01-02T03:04:05.000Z", user="U1"):
    return {"recordId": record_id, "createdbyUserId": user, "recordLastUpdatedUtcTs": updated}


def award(award_id, account, values, kind="SkyMiles", status="Completed", reason="Medical", **extra):
    a = {
        "customerCaseAgent": agent(award_id),
        "compensationCustomerId": account,
        "compensationRecordTypeCode": kind,
        "compensationReasonText": reason,
        "statusCode": status,
        "compensationValue": values,
    }
    a.update(extra)
    return a


def value(amount, currency, miles):
    return {"compensationAmt": {"currencyAmt": amount, "currencyCode": currency}, "compensationMilesCnt": miles}


def document(pcid, account, case_id, case_nb="1", awards=None, members=None, created="2025-01-01T01:00:00.000Z", **case_fields):
    case = {"customerCaseAgent": agent(case_id), "caseNum": case_nb, "caseCreatedDate": created}
    if awards is not None:
        case["customerCaseCompensation"] = awards
    case.update(case_fields)
    customer = {
        "persistentCustomerId": pcid,
        "customerAgent": {"recordId": account},
        "customerName": {"firstName": f"F{pcid}", "lastName": f"L{pcid}"},
        "primaryEmailAdr": f"{pcid}@example.invalid",
    }
    if members is not None:
        customer["loyaltyMembers"] = members
    return {"customerCaseSummary": {"customer": customer, "customerCase": case}}


def files(spark, bodies):
    """A case-file table: one row per body (a dict/list is serialised, a str is used as is)."""
    rows = []
    for i, b in enumerate(bodies, start=1):
        text = b if isinstance(b, str) else json.dumps(b)
        rows.append((i, f"inbound/test/{i}.json", T0 + dt.timedelta(hours=i), text))
    return spark.createDataFrame(rows, CASE_FILE_COLUMNS)
