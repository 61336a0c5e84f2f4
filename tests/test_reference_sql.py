"""Every job that has reference SQL returns exactly the SQL's rows, at two scales and on odd rows."""

import importlib

import pytest

from feira.plans import sql as reference_sql

from table_helpers import assert_same_rows

PLAN_MODULES = ["commerce", "customers", "delivery", "etl", "exports", "geo", "model_reports", "pages",
                "payments", "profiling", "review_text"]


def _job(name):
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"feira.plans.{mod}")
        if hasattr(m, f"{name}_job"):
            return getattr(m, f"{name}_job")
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql.available())
@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(_job(name)(spark, data_dir), reference_sql.load(name), data_dir)
