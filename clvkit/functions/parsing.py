"""Parsing of the text columns of landed invoice lines.

Landed lines keep every business column as text.  These expressions decide
what counts as a valid number, time or customer id, without Python UDFs and
without the session time zone (times are naive local times).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \\z (end of text); "$" would also match before a final newline.
# Accepted invoice time layouts: ISO "yyyy-MM-dd HH:mm:ss" and the US export
# layout "M/d/yyyy H:mm" (month, day and hour with one or two digits).
ISO_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
US_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"

# A plain decimal number: optional minus, digits, optional point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Customer id spellings that mean "no customer".
MISSING_CUSTOMER = ("", "NA")


def invoice_time(text: Column) -> Column:
    """Parse an invoice time to ``timestamp_ntz``; NULL unless it is a real time.

    Impossible dates (Feb 30), hours above 23, minutes or seconds above 59 and
    any other layout give NULL.
    """
    t = F.trim(text)
    us_as_iso = F.regexp_replace(t, US_TIME, "$3-$1-$2 $4:$5:00")
    return F.when(t.rlike(ISO_TIME), t.try_cast("timestamp_ntz")).when(
        t.rlike(US_TIME), us_as_iso.try_cast("timestamp_ntz")
    )


def plain_decimal(text: Column) -> Column:
    """Parse trimmed text as a double when it is a plain decimal, else NULL.

    ``NaN``, ``1,25``, ``1e5``, empty text and NULL are all invalid.
    """
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def normalise_customer_id(text: Column) -> Column:
    """Trim blanks and drop one trailing ``.0``; NULL for missing ids."""
    t = F.trim(text)
    t = F.when(t.endswith(".0"), F.substring(t, F.lit(1), F.length(t) - 2)).otherwise(t)
    return F.when(~t.isin(*MISSING_CUSTOMER), t)


def is_cancelled(invoice: Column) -> Column:
    """True for invoices starting with a capital ``C``; never NULL."""
    return F.coalesce(invoice.startswith("C"), F.lit(False))
