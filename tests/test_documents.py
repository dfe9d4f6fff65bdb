"""Parsing, unnesting and join semantics on small hand-built documents (made-up values)."""

from collections import Counter

from casework.operators import entities as E
from casework.operators import joins as J
from casework.sources.documents import case_objects, invalid_case_files
from tests.docs import award, document, files, value


def objs_of(spark, bodies):
    return case_objects(files(spark, bodies))


def test_object_array_and_invalid_bodies(spark):
    a = document("P1", "A1", "C1")
    b = document("P2", "A2", "C2")
    bodies = [a, [b, None, a], '{"customerCaseSummary": {"customer": ', "[1, 2]", '"text"']
    objs = objs_of(spark, bodies).select("doc_seq", "elem_pos").collect()
    assert sorted(tuple(r) for r in objs) == [(1, 0), (2, 0), (2, 2)]
    bad = invalid_case_files(files(spark, bodies)).select("doc_seq").collect()
    assert sorted(r[0] for r in bad) == [3, 5]


def test_paired_and_product_values(spark):
    doc = document("P1", "A1", "C1", awards=[award("W1", "A1", [value(10, "USD", 100), value(20, "EUR", 200)])])
    objs = objs_of(spark, [doc])
    assert E.compensation_values_paired(objs).count() == 2
    assert E.compensation_values_product(objs).count() == 8


def test_award_without_values_only_in_awards(spark):
    doc = document("P1", "A1", "C1", awards=[award("W1", "A1", None), award("W2", "A1", [])])
    objs = objs_of(spark, [doc])
    assert E.compensation_awards(objs).count() == 2
    assert E.compensation_values_paired(objs).count() == 0
    assert E.compensation_values_product(objs).count() == 0


def test_null_case_number_keeps_case_without_awards(spark):
    doc = document("P1", "A1", "C1", case_nb=None, awards=[award("W1", "A1", [value(10, "USD", None)])])
    j2 = J.case_compensation(E.cases(objs_of(spark, [doc])), E.compensation_values(objs_of(spark, [doc])))
    rows = j2.select("case_sfdc_case_id", "sfdc_comp_typ_id").collect()
    assert [tuple(r) for r in rows] == [("C1", None)]


def test_recipient_from_another_document_keeps_owner_pcid(spark):
    owner = document("P1", "A1", "C1", awards=[award("W1", "A2", [value(5, "USD", None)])])
    other = document("P2", "A2", "C2", members=[{"loyaltyMemberId": "M2", "carrierCode": "DL"}])
    j3 = J.recipient_stage(objs_of(spark, [owner, other]))
    row = j3.where("case_sfdc_case_id = 'C1'").select("pcid", "sfdc_acct_id", "frst_nm", "loyaltymemberid").collect()
    assert [tuple(r) for r in row] == [("P1", "A2", "FP2", "M2")]


def test_loyalty_pools_across_documents_and_blanks_customers_without(spark):
    d1 = document("P1", "A1", "C1", members=[{"loyaltyMemberId": "M1", "carrierCode": "DL"}])
    d2 = document("P1", "A1", "C2", members=[{"loyaltyMemberId": "M9", "carrierCode": "AF"}, None])
    d3 = document("P3", "A3", "C3", members=[None])
    rows = sorted(tuple(r) for r in E.customer_loyalty(objs_of(spark, [d1, d2, d3, d1])).collect())
    assert rows == [("P1", "M1", "DL"), ("P1", "M9", "AF"), ("P3", "", "")]


def test_wide_fan_out_and_repeat_documents(spark):
    doc = document(
        "P1",
        "A1",
        "C1",
        awards=[award("W1", "A1", [value(1, "USD", None)])],
        members=[{"loyaltyMemberId": "M1", "carrierCode": "DL"}],
        booking=[{"customerCaseAgent": {"recordId": f"B{i}"}, "bookingCaseId": "C1"} for i in range(2)],
        accountableDocument=[{"customerCaseAgent": {"recordId": f"T{i}"}} for i in range(3)],
        customerCaseFlightLeg=[
            {"customerCaseAgent": {"recordId": f"L{i}"}, "caseFlightLegCaseId": "C1", "flightleg": {"flightNum": str(i)}}
            for i in range(2)
        ],
    )
    once = J.wide_cases(objs_of(spark, [doc]))
    assert len(once.columns) == 88
    assert once.count() == 12
    twice = J.wide_cases(objs_of(spark, [doc, doc]))
    assert Counter(map(tuple, twice.collect())) == Counter(map(tuple, once.collect()))


def test_leg_naming_another_case_attaches_there(spark):
    d1 = document("P1", "A1", "C1")
    d2 = document(
        "P2", "A2", "C2",
        customerCaseFlightLeg=[{"customerCaseAgent": {"recordId": "L1"}, "caseFlightLegCaseId": "C1", "flightleg": {"flightNum": "7"}}],
    )
    wide = J.wide_cases(objs_of(spark, [d1, d2]))
    got = {r["case_sfdc_case_id"]: r["flightleg"] for r in wide.collect()}
    assert got["C1"] == '{"flightNum":"7"}' and got["C2"] is None


def test_complaint_codes_and_legs(spark):
    complaint = {
        "customerCaseAgent": {"recordId": "F1"},
        "complaintCodes": ["X", "Y"],
        "flightleg": [{"customerCaseAgent": {"recordId": "G1"}}, {"customerCaseAgent": {"recordId": "G2"}}, None],
    }
    objs = objs_of(spark, [document("P1", "A1", "C1", customerCaseComplaint=[complaint, None])])
    assert E.case_complaints(objs).select("leg_count").collect()[0][0] == 2
    assert E.complaint_codes(objs).count() == 2
    assert E.complaint_legs(objs).count() == 4


def test_flags_read_as_text_and_case_sensitive_names(spark):
    doc = document("P1", "A1", "C1")
    doc["customerCaseSummary"]["customer"].update({"fraud": True, "noFly": "Y", "NOFLY": "ignored"})
    row = E.customers_flat(objs_of(spark, [doc])).select("frd_ind", "no_fly_ind").collect()[0]
    assert tuple(row) == ("true", "Y")


def test_gate_and_completeness(spark):
    without = [document("P1", "A1", "C1"), document("P2", "A2", "C2", awards=[])]
    assert E.has_compensation(objs_of(spark, without)).collect()[0][0] is False
    with_null = without + [document("P3", "A3", "C3", awards=[None])]
    assert E.has_compensation(objs_of(spark, with_null)).collect()[0][0] is True
    counts = {r["array_path"]: tuple(r)[1:] for r in E.array_completeness(objs_of(spark, with_null)).collect()}
    assert counts["customer.loyaltyMembers"] == (3, 0, 0)
    assert set(counts) == set(E.COMPLETENESS_PATHS)


def test_narrow_and_wide_builds_agree(spark, sf_small):
    from casework.plans.cases import objects

    objs = objects(spark, sf_small)
    j3 = J.recipient_stage(objs)
    wide = J.wide_cases(objs)
    assert Counter(map(tuple, wide.select(*J.J3_COLUMNS).distinct().collect())) == Counter(map(tuple, j3.collect()))
    assert j3.count() == j3.distinct().count()


def test_curated_bookings_without_bookings_has_null_key(spark):
    from casework.operators import publish as P

    with_award = document("P1", "A1", "C1", awards=[award("W1", "A9", [value(1, "USD", None)])])
    objs = objs_of(spark, [with_award, document("P9", "A9", "C9")])
    rows = {r["case_sfdc_case_id"]: r for r in P.curated_bookings(objs).collect()}
    assert rows["C1"]["tbl_row_id"] is None and rows["C1"]["sfdc_acct_id"] == "A9" and rows["C1"]["sfdc_pnr_nm"] == ""
    assert rows["C9"]["sfdc_acct_id"] is None


def test_rollup_keeps_repeated_legs_and_omits_null_keys(spark):
    from casework.operators.feedback import rollup_flight_legs

    rows = [("C1", "12", "2025-01-02", None, "BBB"), ("C1", "12", "2025-01-02", None, "BBB"), ("C1", "07", "2025-01-01", "ÅAA", "CCC"),
            (None, "1", None, None, None)]
    df = spark.createDataFrame(rows, "sfdc_case_id string, flightnum string, flightorigindate string, "
                                     "scheduledoriginairportcode string, scheduleddestinationairportcode string")
    got = {r[0]: r[1] for r in rollup_flight_legs(df).collect()}
    assert got["C1"] == ('[{"flightNum":"07","flightOriginDate":"2025-01-01","scheduledOriginAirportCode":"ÅAA",'
                         '"scheduledDestinationAirportCode":"CCC"},'
                         '{"flightNum":"12","flightOriginDate":"2025-01-02","scheduledDestinationAirportCode":"BBB"},'
                         '{"flightNum":"12","flightOriginDate":"2025-01-02","scheduledDestinationAirportCode":"BBB"}]')
    assert got[None] == '[{"flightNum":"1"}]'


def test_curated_compensation_has_no_duplicate_rows(spark):
    from casework.operators import publish as P

    members = [{"loyaltyMemberId": "M1", "carrierCode": "DL"}, {"loyaltyMemberId": "M1", "carrierCode": "KL"}]
    doc = document("P1", "A1", "C1", awards=[award("W1", "A1", [value(3, "USD", None)])], members=members)
    c1 = P.curated_compensation(J.recipient_stage(objs_of(spark, [doc])))
    assert len(c1.columns) == 111
    assert c1.count() == 1


def test_curated_compensation_holds_no_joined_rows_to_deduplicate(spark):
    from casework.operators import publish as P

    members = [{"loyaltyMemberId": "M1", "carrierCode": "DL"}, {"loyaltyMemberId": "M1", "carrierCode": "KL"}]
    docs = [
        document("P1", "A1", "C1", awards=[award("W1", "A1", [value(3, "USD", None), value(3, "USD", None)])], members=members),
        document("P1", "A2", "C1", awards=[award("W1", "A1", [value(3, "USD", None)]), award("W2", None, [value(4, "EUR", 1)])]),
        document("P2", "A1", "C2"),
        document("P2", "A1", "C2"),
    ]
    objs = objs_of(spark, docs)
    rows = P.curated_compensation_of(objs)
    expected = P.curated_compensation(J.recipient_stage(objs))
    assert sorted(map(str, rows.collect())) == sorted(map(str, expected.collect()))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")  # from the root down, joins come first


def test_product_pairing_in_the_wide_view(spark):
    doc = document("P1", "A1", "C1", awards=[award("W1", "A1", [value(10, "USD", 100), value(20, "EUR", 200)])])
    objs = objs_of(spark, [doc])
    assert J.wide_cases(objs).count() == 2
    product = J.wide_cases(objs, pairing="product")
    assert product.count() == 8
    assert product.select("comp_amt", "curr_cd_txt", "sm_val_nb").distinct().count() == 8


def test_case_without_award_keeps_owner_and_null_recipient(spark):
    with_award = document("P1", "A1", "C1", awards=[award("W1", "A1", [value(5, "USD", None)])])
    without = document("P2", "A2", "C2")
    rows = {r["case_sfdc_case_id"]: r for r in J.recipient_stage(objs_of(spark, [with_award, without])).collect()}
    assert set(rows) == {"C1", "C2"}
    assert rows["C2"]["pcid"] == "P2" and rows["C2"]["sfdc_acct_id"] is None and rows["C2"]["frst_nm"] is None
    assert rows["C1"]["sfdc_acct_id"] == "A1" and rows["C1"]["frst_nm"] == "FP1"
