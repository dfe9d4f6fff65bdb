"""Declared schema of a case document and helpers to prune it.

Case files are read with this schema, never with inference: inference drops a
field that is absent from a whole batch and types an always-empty array as
``array<string>``.  Every leaf is nullable; identifiers, times and flags are
text (a JSON ``true`` reads as ``'true'``), amounts are ``decimal(18,2)``,
counts ``bigint``.  Field names match case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
AMOUNT = T.DecimalType(18, 2)
LONG = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _strings(*names: str) -> T.StructType:
    return _struct(*[(n, S) for n in names])


AGENT = _strings("recordId", "createdbyUserId", "recordLastUpdatedUtcTs")
ADDRESS = _strings("addressLine1Text", "cityLocalityName", "districtTownName", "countryCode", "postalCode")
LEG_PAYLOAD = _strings(
    "flightNum",
    "flightOriginDate",
    "scheduledOriginAirportCode",
    "scheduledDestinationAirportCode",
    "operatingCarrierCode",
)

CUSTOMER = _struct(
    ("persistentCustomerId", S),
    ("customerAgent", _strings("recordId")),
    ("customerName", _strings("firstName", "lastName", "middleName", "nameSuffixCode")),
    ("birthDate", S),
    ("primaryEmailAdr", S),
    ("workEmailAdr", S),
    ("otherEmailAdr", S),
    ("mailingAdr", ADDRESS),
    ("mobileNum", S),
    ("otherAdr", ADDRESS),
    ("otherPhoneNum", S),
    ("primaryPhoneNum", S),
    ("contactedDot", S),
    ("excessiveCompensation", S),
    ("fraud", S),
    ("noFly", S),
    ("threatenedDot", S),
    ("warningLetter", S),
    ("loyaltyMembers", T.ArrayType(_strings("loyaltyMemberId", "carrierCode"))),
)

COMPENSATION_VALUE = _struct(
    ("compensationAmt", _struct(("currencyAmt", AMOUNT), ("currencyCode", S))),
    ("compensationMilesCnt", LONG),
)

COMPENSATION = _struct(
    ("customerCaseAgent", AGENT),
    ("compensationCustomerId", S),
    ("compensationCaseId", S),
    ("compensationUuidNum", S),
    ("compensationRecordTypeCode", S),
    ("compensationReasonText", S),
    ("compensationValue", T.ArrayType(COMPENSATION_VALUE)),
    ("giftBasketMessageText", S),
    ("refundReasonText", S),
    ("documentNum", S),
    ("issuingBankName", S),
    ("bankAdr", S),
    ("bankPhoneNum", S),
    ("bankCode", S),
    ("branchName", S),
    ("branchCode", S),
    ("customerName", S),
    ("statusCode", S),
)

BOOKING = _struct(("customerCaseAgent", AGENT), ("bookingCaseId", S), ("recordLocatorId", S))

TICKET = _struct(
    ("customerCaseAgent", AGENT),
    ("accountableDocumentCaseId", S),
    ("accountableDocumentNum", S),
    ("ticketDesignatorCode", S),
    ("seatId", S),
)

FLIGHT_LEG = _struct(
    ("customerCaseAgent", AGENT),
    ("caseFlightLegCaseId", S),
    ("costPerSegmentAmt", AMOUNT),
    ("mileageCnt", LONG),
    ("mileagePercentageNum", T.DoubleType()),
    ("flightleg", LEG_PAYLOAD),
)

COMPLAINT = _struct(
    ("customerCaseAgent", AGENT),
    ("complaintRecordTypeCode", S),
    ("bookingClassOfServiceCode", S),
    ("cabinNum", S),
    ("cabinClassOperatingCarrierCode", S),
    ("complaintCityCode", S),
    ("complaintLocationText", S),
    ("complaintSsrText", S),
    ("complaintCodes", T.ArrayType(S)),
    ("flightleg", T.ArrayType(_struct(("customerCaseAgent", AGENT), ("flightleg", LEG_PAYLOAD)))),
)

CUSTOMER_CASE = _struct(
    ("customerCaseAgent", AGENT),
    ("caseNum", S),
    ("caseOriginDesc", S),
    ("customerCaseRecordTypeCode", S),
    ("caseClosedUtcTs", S),
    ("caseCreatedDate", S),
    ("caseComplaintDesc", S),
    ("caseStatusCode", S),
    ("subjectDesc", S),
    ("caseTypeDesc", S),
    ("accountNum", S),
    ("baggageDOTDisabilityCode", S),
    ("caseSummaryText", S),
    ("baggageClaimAmt", AMOUNT),
    ("deniedBagClaimReasonText", S),
    ("baggageDisabilityItemText", S),
    ("psrExcludedReasonText", S),
    ("baggageExclusionAmt", AMOUNT),
    ("baggageExclusionReasonText", S),
    ("inboundLanguageCode", S),
    ("initialReceivedDate", S),
    # Related contacts are opaque objects; reading them as text keeps their JSON.
    ("customerCaseRelationship", T.ArrayType(S)),
    ("customerCaseCompensation", T.ArrayType(COMPENSATION)),
    ("booking", T.ArrayType(BOOKING)),
    ("accountableDocument", T.ArrayType(TICKET)),
    ("customerCaseFlightLeg", T.ArrayType(FLIGHT_LEG)),
    ("customerCaseComplaint", T.ArrayType(COMPLAINT)),
)

SUMMARY = _struct(("customer", CUSTOMER), ("customerCase", CUSTOMER_CASE))
DOCUMENT = _struct(("customerCaseSummary", SUMMARY))

# Columns of the inbound-file table: one row per landed file.
CASE_FILE_COLUMNS = "doc_seq bigint, file_name string, arrived_ts timestamp, body string"


def prune(struct: T.StructType, keep: list[str] | None) -> T.StructType:
    """Keep only the named top-level fields of ``struct`` (all when ``keep`` is None).

    A pruned schema lets the JSON parser skip whole subtrees, which matters
    when a query needs two identifiers out of a document of many kilobytes.
    """
    if keep is None:
        return struct
    names = set(keep)
    unknown = names - set(struct.fieldNames())
    if unknown:
        raise ValueError(f"unknown fields: {sorted(unknown)}")
    return T.StructType([f for f in struct.fields if f.name in names])


def document_schema(customer: list[str] | None = None, case: list[str] | None = None) -> T.StructType:
    """The document schema, optionally pruned to some customer and case fields."""
    return _struct(
        ("customerCaseSummary", _struct(("customer", prune(CUSTOMER, customer)), ("customerCase", prune(CUSTOMER_CASE, case))))
    )
