"""Column expressions used across the loan jobs."""

from loanlens.functions.columns import (
    BAD_STATUSES,
    COHORT_STATUSES,
    EMPLOYMENT_GROUPS,
    GRADES,
    KNOWN_STATUSES,
    TROUBLED_STATUSES,
    canonical_status,
    differs,
    emp_group,
    flag,
    loan_return,
    month_start,
    utc_month,
    nan_to_null,
    normalise_space,
    parse_month,
    strip_space,
)

__all__ = [
    "BAD_STATUSES",
    "COHORT_STATUSES",
    "EMPLOYMENT_GROUPS",
    "GRADES",
    "KNOWN_STATUSES",
    "TROUBLED_STATUSES",
    "canonical_status",
    "differs",
    "emp_group",
    "flag",
    "loan_return",
    "month_start",
    "utc_month",
    "nan_to_null",
    "normalise_space",
    "parse_month",
    "strip_space",
]
