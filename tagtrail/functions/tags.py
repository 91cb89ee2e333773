"""Decoders for campaign tags and other underscore-separated codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(col: Column) -> Column:
    """Pieces of ``col`` split on '_' with empty pieces dropped."""
    return F.array_remove(F.split(col, "_"), "")


def token(col: Column, n: int) -> Column:
    """The nth (1-based) non-empty '_' piece, NULL when missing."""
    return F.try_element_at(tokens(col), F.lit(n))


def int_or_null(col: Column) -> Column:
    """An optionally signed decimal integer as bigint, else NULL."""
    return F.when(col.rlike(r"^-?[0-9]+$"), col.try_cast("bigint"))


def digits_or_null(col: Column) -> Column:
    """A run of ASCII digits as bigint, else NULL (no sign, not empty)."""
    return F.when(col.rlike(r"^[0-9]+$"), col.try_cast("bigint"))


def yyyymmdd(col: Column) -> Column:
    """Eight ASCII digits read as a date; NULL when not a valid date."""
    return F.when(col.rlike(r"^[0-9]{8}$"), F.try_to_date(col, "yyyyMMdd"))


def send_date_of(campaign: Column) -> Column:
    """Send date from the first eight characters of a campaign tag."""
    return yyyymmdd(F.substring(campaign, 1, 8))


def mail_device(campaign: Column) -> Column:
    """Mail edition from campaign token 2: 'PC…' gives 2, 'MO…' gives 1, else 99."""
    head = F.substring(F.upper(token(campaign, 2)), 1, 2)
    return (F.when(head == "PC", F.lit(2)).when(head == "MO", F.lit(1))
            .otherwise(F.lit(99)).cast("tinyint"))


def coded_device(tok: Column) -> Column:
    """Device code carried as text: '1' gives 1, '2' gives 2, anything else 99."""
    return F.when(tok.isin("1", "2"), tok.cast("tinyint")).otherwise(F.lit(99).cast("tinyint"))


# Push tag: 'PUSH_' + kind letter + three digits + '_' + sub code + '_' + yyyyMMdd.
PUSH_TAG = r"PUSH_([MSNP])([0-9]{3})_([^_]+)_([0-9]{8})"


def push_tag_parts(text: Column, prefix: str = "") -> dict[str, Column]:
    """Kind, number, lookup key and send date of the first push tag in ``text``."""
    pattern = prefix + PUSH_TAG
    found = text.rlike(pattern)
    kind = F.when(found, F.regexp_extract(text, pattern, 1))
    num = F.when(found, F.regexp_extract(text, pattern, 2))
    sub = F.when(found, F.regexp_extract(text, pattern, 3))
    day = F.when(found, yyyymmdd(F.regexp_extract(text, pattern, 4)))
    return {
        "found": found,
        "kind": kind,
        "number": num,
        "key": F.concat(kind, num, F.lit("_"), sub),
        "send_date": day,
    }


def new_arrival_email_id(campaign: Column) -> Column:
    """Email id of a new-arrival tag: campaign token 1 from its 13th character."""
    return digits_or_null(F.substr(token(campaign, 1), F.lit(13)))
