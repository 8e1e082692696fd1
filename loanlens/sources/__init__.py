"""Readers, schemas and written tables."""

from loanlens.sources.tables import (
    LOAN_BOOK_SCHEMA,
    LOAN_SCORES_SCHEMA,
    LOAN_UPDATES_SCHEMA,
    RATE_CARD_SCHEMA,
    read_loan_book,
    read_loan_scores,
    read_loan_updates,
    read_rate_card,
    read_loans_csv,
    table_path,
)
from loanlens.sources.store import LoanDatabase, workspace_root

__all__ = [
    "LOAN_BOOK_SCHEMA",
    "LOAN_SCORES_SCHEMA",
    "LOAN_UPDATES_SCHEMA",
    "RATE_CARD_SCHEMA",
    "LoanDatabase",
    "read_loan_book",
    "read_loan_scores",
    "read_loan_updates",
    "read_rate_card",
    "read_loans_csv",
    "table_path",
    "workspace_root",
]
