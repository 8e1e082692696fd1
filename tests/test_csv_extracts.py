"""CSV extracts whose files differ in column order and content."""

from __future__ import annotations

import csv

import pytest

from loanlens.plans.loans import ingest_loan_extracts, load_csv_extracts
from loanlens.sources.tables import LOAN_BOOK_SCHEMA, read_loans_csv

NAMES = [f.name for f in LOAN_BOOK_SCHEMA]

# Made up for the test: text that a careless reader would change.
AWKWARD = [" 36 months", "a,b", 'say "hi"', "two\nlines", "back\\slash\\", "n/a", " spaces ", "žluťoučký", "O'Neil", '"']


def _write(path, names, *rows):
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(names)
        writer.writerows([[row.get(n, "") for n in names] for row in rows])


def test_files_of_one_folder_may_order_columns_differently(spark, tmp_path):
    folder = tmp_path / "in csv"
    folder.mkdir()
    _write(folder / "a.csv", NAMES, {"id": 1, "loan_amnt": 100.0, "funded_amnt": 90.0, "source_file": "a"})
    _write(folder / "b.csv", ["extra", *NAMES[::-1]], {"id": 2, "loan_amnt": 200.0, "funded_amnt": 180.0, "extra": "x", "open_acc": "3.0", "dti": "NaN"})
    _write(folder / "empty.csv", NAMES)
    (folder / "nothing.csv").write_text("")
    got = {r.id: r for r in read_loans_csv(spark, str(folder)).collect()}
    assert {k: (r.loan_amnt, r.funded_amnt) for k, r in got.items()} == {1: (100.0, 90.0), 2: (200.0, 180.0)}
    assert got[2].open_acc == 3 and got[2].dti is None and got[2].source_file is None


def test_text_keeps_every_character(spark, tmp_path):
    _write(tmp_path / "a.csv", NAMES, *[{"id": k, "emp_title": t, "desc": t * 2} for k, t in enumerate(AWKWARD)])
    rows = read_loans_csv(spark, str(tmp_path / "a.csv")).orderBy("id").collect()
    assert [(r.emp_title, r.desc) for r in rows] == [(t, t * 2) for t in AWKWARD]


def test_a_missing_column_is_named(spark, tmp_path):
    _write(tmp_path / "a.csv", NAMES, {"id": 1})
    _write(tmp_path / "b.csv", [n for n in NAMES if n != "grade"], {"id": 2})
    with pytest.raises(ValueError, match="b.csv lacks the columns grade"):
        read_loans_csv(spark, str(tmp_path))


def test_ingest_reads_the_loaded_table(spark, tmp_path):
    _write(tmp_path / "a.csv", NAMES, {"id": 7, "term": " 36 months", "issue_d": "Jan-2012", "funded_amnt": 5, "int_rate": 3, "source_file": "a"})
    load_csv_extracts(spark, str(tmp_path / "a.csv"), str(tmp_path / "loaded"))
    assert [(r.id, r.term, r.is_valid) for r in ingest_loan_extracts(spark, str(tmp_path / "loaded")).collect()] == [(7, " 36 months", True)]
