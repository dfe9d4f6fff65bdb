"""Business rules of the published compensation events.

Each rule is a Column expression.  Matching is exact, case-sensitive and
untrimmed unless a rule says otherwise; the spellings below are the ones the
care system uses (including two reasons with a leading space and both
'International Payment' and 'International Payments').  Numeric text is read
with ``try_cast`` so that bad input gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.functions.text import col_or_name, is_present

# Award reason -> published reason category.  Anything else, NULL included,
# becomes 'Goodwill Gesture'.
REASON_CATEGORIES: dict[str, list[str]] = {
    "Goodwill Gesture": ["Goodwill Gesture", "Customer Inconvenience", "Fulfillment", "FPOC Res", "FPOC ACS"],
    "Seat Issue": ["Customer Changes Seat"],
    "Meal Service Issue": ["Meal Shortage", "Lack of Special Meal"],
    "Medical Assist": ["Medical"],
    "IFE Issue": [" IFE issues < 20"],
    "EU Regulation": [" EU"],
    "Israel Regulation": ["Israel ASL"],
    "Out of Pocket Expenses": ["Reimbursement"],
    "Employee Behavior": ["Employee Issue"],
    "Brazil Regulation": ["ANAC Directive 141"],
    "Chile Regulation": ["Chile Passenger Protection"],
    "Care and Assistance Chile": ["Care & Assistance Chile"],
    "Care and Assistance EU": ["Care & Assistance EU"],
    "Care and Assistance Israel": ["Care & Assistance Israel"],
}
DEFAULT_REASON_CATEGORY = "Goodwill Gesture"

# Award type -> published type code.  Other values pass through unchanged.
TYPE_CODES: dict[str, list[str]] = {
    "TCV": ["ECV"],
    "Monetary": ["Cash", "Check", "International Payments"],
    "Gift Card": ["Delta Choices", "Gift Card"],
    "Drink Coupons": ["Inflight Coupons"],
    "Ground Transportation": ["Transportation Voucher"],
    "Meal Voucher": ["Food Voucher"],
    "Refund": ["Refunds"],
    "Gift Basket": ["Gift Baskets"],
    "Sky Miles": ["SkyMiles"],
}

# Fulfilment states: (status, award types) -> state, first match wins.
FULFILLED_TYPES = ["Gift Basket", "Inflight Coupons", "Sky Club Pass"]
REJECTED_TYPES = ["Wire Transfer", "Gift Basket", "Refunds", "Check", "Inflight Coupons", "Sky Club Pass"]
VOIDED_TYPES = ["Wire Transfer", "Refunds", "Check"]

# Unit prices of awards counted in units rather than money.
UNIT_PRICES = {"Inflight Coupons": 10, "Sky Club Pass": 50}

AMOUNT_TYPE = "decimal(18,2)"


def recode(c: Column | str, mapping: dict[str, list[str]], default: Column | str | None = None) -> Column:
    """First-match CASE: a value listed under a key becomes that key, else ``default``.

    ``default`` None keeps the input value; a string is a literal.
    """
    value = col_or_name(c)
    expr = None
    for out, inputs in mapping.items():
        cond = value.isin(inputs)
        expr = F.when(cond, F.lit(out)) if expr is None else expr.when(cond, F.lit(out))
    if default is None:
        fallback = value
    elif isinstance(default, str):
        fallback = F.lit(default)
    else:
        fallback = default
    return expr.otherwise(fallback)


def reason_category(reason: Column | str) -> Column:
    return recode(reason, REASON_CATEGORIES, DEFAULT_REASON_CATEGORY)


def compensation_type(award_type: Column | str) -> Column:
    return recode(award_type, TYPE_CODES)


def fulfilment_status(
    award_type: Column | str, status: Column | str, document_nb: Column | str, override: Column | None = None
) -> Column:
    """FULFILLED / REJECTED / VOIDED / REQUESTED from status and type; an override wins."""
    t, s, doc = col_or_name(award_type), col_or_name(status), col_or_name(document_nb)
    derived = (
        F.when((s == "Completed") & (((t == "Check") & doc.isNotNull()) | t.isin(FULFILLED_TYPES)), F.lit("FULFILLED"))
        .when((s == "Failed") & t.isin(REJECTED_TYPES), F.lit("REJECTED"))
        .when((s == "Void") & t.isin(VOIDED_TYPES), F.lit("VOIDED"))
        .otherwise(F.lit("REQUESTED"))
    )
    return derived if override is None else F.coalesce(override, derived)


def status_timestamp(modified: Column | str, override: Column | None = None) -> Column:
    m = col_or_name(modified)
    return m if override is None else F.coalesce(override, m)


def whole_number(text: Column | str) -> Column:
    """Trimmed text read as a whole number; NULL when blank or not a number."""
    return F.trim(col_or_name(text)).try_cast("bigint")


def unit_value(quantity: Column | str, price: int) -> Column:
    """price x quantity; a missing quantity, or one whose value no amount can hold, counts as 0."""
    value = F.try_multiply(F.lit(price), whole_number(quantity)).try_cast(AMOUNT_TYPE)
    return F.coalesce(value, F.lit(0).cast(AMOUNT_TYPE))


def compensation_amount(
    award_type: Column | str, amount: Column | str, quantity: Column | str | None, gift_text: Column | str
) -> Column:
    """Amount by type: unit awards priced per unit, gift baskets from their text, else the amount."""
    t = col_or_name(award_type)
    qty = F.lit(None).cast("string") if quantity is None else col_or_name(quantity)
    expr = None
    for name, price in UNIT_PRICES.items():
        expr = (F.when if expr is None else expr.when)(t == name, unit_value(qty, price))
    return (
        expr.when(t == "Gift Basket", F.trim(col_or_name(gift_text)).try_cast(AMOUNT_TYPE))
        .otherwise(col_or_name(amount).cast(AMOUNT_TYPE))
    )


def compensation_currency(award_type: Column | str, currency: Column | str, override: Column | None = None) -> Column:
    t = col_or_name(award_type)
    derived = (
        F.when(t.isin("Gift Basket", "Delta Choices", "Gift Card"), F.lit(""))
        .when(t == "International Payment", F.lit("USD"))
        .otherwise(col_or_name(currency))
    )
    return derived if override is None else F.coalesce(override, derived)


def compensation_miles(award_type: Column | str, miles: Column | str) -> Column:
    t = col_or_name(award_type)
    return F.when((F.trim(t) == "SkyMiles") | (t == "Flying Blue Miles"), col_or_name(miles))


def voucher_number(award_type: Column | str, uuid_txt: Column | str) -> Column:
    return F.when(col_or_name(award_type) == "ECV", col_or_name(uuid_txt)).otherwise(F.lit(""))


def transaction_reference(award_type: Column | str, check_nb: Column | str, uuid_txt: Column | str) -> Column:
    t = col_or_name(award_type)
    return F.when(t == "Check", col_or_name(check_nb)).when(t == "Delta Choices", col_or_name(uuid_txt))


def loyalty_carrier(award_type: Column | str, member_id: Column | str, flying_blue_nb: Column | str | None) -> Column:
    """'DL' for SkyMiles with a member id, 'AF' for Flying Blue with an account, else ''."""
    t = F.trim(col_or_name(award_type))
    fb = F.lit(None).cast("string") if flying_blue_nb is None else col_or_name(flying_blue_nb)
    return (
        F.when((t == "SkyMiles") & is_present(member_id), F.lit("DL"))
        .when((t == "Flying Blue Miles") & is_present(fb), F.lit("AF"))
        .otherwise(F.lit(""))
    )


def loyalty_account(award_type: Column | str, member_id: Column | str, flying_blue_nb: Column | str | None) -> Column:
    t = F.trim(col_or_name(award_type))
    fb = F.lit(None).cast("string") if flying_blue_nb is None else col_or_name(flying_blue_nb)
    return F.when(t == "SkyMiles", col_or_name(member_id)).when(t == "Flying Blue Miles", fb).otherwise(F.lit(""))
