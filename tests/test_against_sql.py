"""Every report that has a DuckDB statement must give the same rows as that statement."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.helpers import assert_frames_match

PLAN_MODULES = ["audit", "borrowers", "loans", "losses", "models", "scores", "servicing", "streams", "trends", "vintages"]

# Jobs that run many Spark jobs per call; compared on one data set only.
SLOW = {"incremental_extract_merge"}


def _cases():
    out = []
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"loanlens.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                out.append((m, attr[:-4].lower()))
    return out


CASES = _cases()


def test_statements_exist():
    assert len(CASES) >= 50


@pytest.mark.parametrize("module,name", CASES, ids=[f"{m}.{n}" for m, n in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, module, name, folder):
    if name in SLOW and folder != "odd":
        pytest.skip("covered on the odd tables")
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    mod = importlib.import_module(f"loanlens.plans.{module}")
    result = getattr(mod, name)(spark, data_dir)
    assert_frames_match(result, getattr(mod, f"{name.upper()}_SQL"), data_dir)
