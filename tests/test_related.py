"""Jobs over all captured tables together, compared with SQL."""

import pytest
from comparison import rows_of, sql_rows

from changeloom.plans import related
from changeloom.plans import related_sql as sql

JOBS = {
    "complete orders": (related.run_complete_order_documents, sql.COMPLETE_ORDER_DOCUMENTS),
    "dangling references": (related.run_dangling_references, sql.DANGLING_REFERENCES),
}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_equals_sql(spark, request, name, folder):
    base, (job, statement) = request.getfixturevalue(folder), JOBS[name]
    found = rows_of(job(spark, base))
    assert found
    assert found == sql_rows(statement, base)
