"""Built-in Spark column expressions for loan data.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation. The helpers encode the few
rules that the obvious Spark call gets wrong for this data:

- ``!=`` with a null gives null and drops the row; ``differs`` counts a null
  on either side as a difference.
- ``NaN > 0.8`` is true in Spark; ``nan_to_null`` removes NaN first.
- ANSI mode raises on a zero divisor; ratios use ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter grades of the marketplace, in order.
GRADES = ["A", "B", "C", "D", "E", "F", "G"]

# Final outcomes that put a loan into the matured cohort.
COHORT_STATUSES = ["Fully Paid", "Charged Off", "Default"]

# Outcomes counted as a charge-off.
BAD_STATUSES = ["Charged Off", "Default"]

# Statuses that close a loan by paying it off, and all statuses that close it.
PAID_OFF_STATUSES = ["Fully Paid", "Does not meet the credit policy. Status:Fully Paid"]
CLOSED_STATUSES = [*PAID_OFF_STATUSES, "Charged Off", "Default", "Does not meet the credit policy. Status:Charged Off"]

# Servicing statuses in their canonical spelling.
KNOWN_STATUSES = [
    "Fully Paid",
    "Charged Off",
    "Default",
    "Current",
    "In Grace Period",
    "Late (16-30 days)",
    "Late (31-120 days)",
    "Does not meet the credit policy. Status:Fully Paid",
    "Does not meet the credit policy. Status:Charged Off",
]

# Statuses that raise a delinquency alert.
TROUBLED_STATUSES = [
    "In Grace Period",
    "Late (16-30 days)",
    "Late (31-120 days)",
    "Default",
    "Charged Off",
]

# Employment length text and the group the repayment model uses for it.
EMPLOYMENT_GROUPS = {
    "< 1 year": "0-3 year",
    "1 year": "0-3 year",
    "2 years": "0-3 year",
    "3 years": "0-3 year",
    "4 years": "4-6 year",
    "5 years": "4-6 year",
    "6 years": "4-6 year",
    "7 years": "7-9 year",
    "8 years": "7-9 year",
    "9 years": "7-9 year",
    "10+ years": "10+ years",
}

_MONTH_TEXT = r"^[A-Za-z]{3}-[0-9]{4}$"
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_INNER_SPACE = r"[\s\p{Z}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode separators included)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalise_space(c: Column | str) -> Column:
    """Strip the ends and collapse every inner run of white space to one space."""
    return F.regexp_replace(strip_space(c), _INNER_SPACE, " ")


def parse_month(c: Column | str) -> Column:
    """First day of the month in ``Mon-YYYY`` (any case) or ISO ``YYYY-MM-DD`` text.

    Surrounding white space is ignored; null or any other text gives null.
    A value that is already a date is truncated to its month.
    """
    col = _col(c)
    t = strip_space(col.cast("string"))
    month_text = F.when(t.rlike(_MONTH_TEXT), F.try_to_date(t, "MMM-yyyy"))
    iso_text = F.when(t.rlike(_ISO_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))
    return F.trunc(F.coalesce(month_text, iso_text), "month")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def utc_month(c: Column | str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int")), "month")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    col = _col(c)
    return F.nanvl(col, F.lit(None).cast("double"))


def loan_return(paid: Column | str, funded: Column | str) -> Column:
    """Lifetime return ``paid / funded - 1``; null when either is null or funded is 0."""
    return F.try_divide(_col(paid), _col(funded)) - F.lit(1.0)


def flag(predicate: Column) -> Column:
    """1 where ``predicate`` holds, else 0; a null predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def differs(a: Column | str, b: Column | str) -> Column:
    """True when ``a`` and ``b`` differ, a null on either side counting as different."""
    return F.coalesce(_col(a) != _col(b), F.lit(True))


def emp_group(c: Column | str) -> Column:
    """Employment-length group (``0-3 year`` ...); anything unlisted gives null."""
    mapping = F.create_map(*[F.lit(x) for kv in EMPLOYMENT_GROUPS.items() for x in kv])
    return F.try_element_at(mapping, _col(c))


def canonical_status(c: Column | str) -> Column:
    """Trimmed status text matched case-insensitively to the known statuses.

    Known statuses come back in their canonical spelling, unknown text stays
    trimmed, and null stays null.
    """
    trimmed = strip_space(_col(c))
    mapping = F.create_map(*[F.lit(x) for s in KNOWN_STATUSES for x in (s.lower(), s)])
    return F.coalesce(F.try_element_at(mapping, F.lower(trimmed)), trimmed)
