"""Every result that SQL can state, compared with its reference SQL."""

from __future__ import annotations

import pytest

from tillroll.plans import line_jobs, master_jobs, record_jobs
from tillroll.plans.sql import reference_sql

from .conftest import assert_matches_sql, duck_over

SPECIAL = {
    "number_lines": line_jobs.number_lines_result,
    "apply_product_changes": master_jobs.apply_product_changes_result,
}


def job_for(name: str):
    if name in SPECIAL:
        return SPECIAL[name]
    for module in (record_jobs, line_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_result_matches_reference_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(job_for(name)(spark, tables), duck_over(tables), reference_sql()[name])
