"""Validation of identifiers in the history extracts, with quarantine of what cannot be fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.text import trim_upper


def locator_validation(bookings: DataFrame) -> DataFrame:
    """Record locators: trimmed, upper-cased and valid when exactly six of A-Z and 0-9."""
    rows = bookings.distinct()
    clean = trim_upper("pnr_rec_locr_id")
    valid = F.coalesce(clean.rlike(r"\A[A-Z0-9]{6}\z"), F.lit(False))
    return rows.select(
        "sfdc_pnr_id",
        "sfdc_case_id",
        F.col("pnr_rec_locr_id").alias("raw_locator"),
        F.when(valid, clean).alias("clean_locator"),
        valid.alias("valid"),
    )


def ticket_number_validation(tickets: DataFrame) -> DataFrame:
    """Ticket numbers: spaces and hyphens removed, valid when exactly 13 ASCII digits."""
    rows = tickets.distinct()
    clean = F.regexp_replace("tkt_doc_nb", r"[ -]", "")
    valid = F.coalesce(clean.rlike(r"\A[0-9]{13}\z"), F.lit(False))
    return rows.select(
        "sfdc_tkt_id",
        "sfdc_case_id",
        F.col("tkt_doc_nb").alias("raw_doc_nb"),
        F.when(valid, clean).alias("clean_doc_nb"),
        valid.alias("valid"),
    )
