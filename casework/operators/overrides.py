"""What paying partners report about awards, and what history says, settled into one value per field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions import rules as R

OVERRIDES = ["comp_stt_typ_cd", "comp_stt_lts", "comp_curr_cd", "qty_nb", "chk_nb", "fb_nb"]


def newest_overrides(messages: DataFrame) -> DataFrame:
    """Per award the newest non-null value of each field that partners override, as ``own_<field>``."""
    newest = [F.max_by(f, F.when(F.col(f).isNotNull(), F.col("override_id"))).alias(f"own_{f}") for f in OVERRIDES]
    return messages.groupBy("sfdc_comp_typ_id").agg(*newest)


def newest_values(history: DataFrame, columns: list[str], *also: Column) -> DataFrame:
    """Per award, each column's greatest non-null value among the rows last modified latest, or all if none has a time.

    ``also`` are further aggregates over all rows of an award.
    """
    changed = "comp_lst_mdfd_ts"
    newest = [F.max(F.struct(changed, c))[c].alias(c) for c in columns]
    return history.groupBy("sfdc_comp_typ_id").agg(F.max(changed).alias(changed), *newest, *also)


def digits(quantity: Column) -> Column:
    """A quantity text without outer spaces if only digits remain, else null."""
    text = F.trim(quantity)
    return F.when(text.rlike(r"\A[0-9]+\z"), text)


#: The history columns that a settlement needs.
SETTLED_FROM = ["comp_typ_ds", "comp_stt_cd", "comp_amt", "curr_cd_txt", "qty_nb", "tkdc_nb", "gift_bskt_msg_txt"]


def settlement() -> dict[str, Column]:
    """Each settled field of an award with its newest history values and overrides."""
    return {
        "comp_stt_typ_cd": R.fulfilment_status("comp_typ_ds", "comp_stt_cd", "tkdc_nb", F.col("own_comp_stt_typ_cd")),
        "comp_stt_lts": R.status_timestamp("comp_lst_mdfd_ts", F.col("own_comp_stt_lts")),
        "comp_amt": R.compensation_amount("comp_typ_ds", "comp_amt", digits(F.coalesce("own_qty_nb", "qty_nb")), "gift_bskt_msg_txt"),
        "comp_curr_cd": R.compensation_currency("comp_typ_ds", "curr_cd_txt", F.col("own_comp_curr_cd")),
        "loyalty_acct_id": F.when(F.col("comp_typ_ds") == "Flying Blue Miles", F.col("own_fb_nb")),
    }
