"""Tables captured later, by nothing but their specs, compared with SQL."""

import json

import pytest
from comparison import rows_of, sql_rows

from changeloom.plans import billing
from changeloom.plans import billing_sql as sql

JOBS = {
    "invoices": (billing.run_sync_invoices, sql.CURRENT_INVOICES),
    "invoice lines": (billing.run_sync_invoice_lines, sql.CURRENT_INVOICE_LINES),
    "invoice documents": (billing.run_invoice_documents, sql.INVOICE_DOCUMENTS),
    "shipments": (billing.run_shipments_with_addresses, sql.SHIPMENTS_WITH_ADDRESSES),
    "payments": (lambda s, d: billing.run_capture_payments(s, d).drop("key", "value"), sql.CAPTURED_PAYMENTS),
}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_equals_sql(spark, request, name, folder):
    base, (job, statement) = request.getfixturevalue(folder), JOBS[name]
    assert rows_of(job(spark, base)) == sql_rows(statement, base)


def test_payment_records_hold_their_row(spark, data_dir):
    for row in billing.run_capture_payments(spark, data_dir).collect():
        key, value = json.loads(row.key), json.loads(row.value)
        columns = ["payment_id", "invoice_id", "amount", "installments", "fx_rate", "account_no", "method", "paid_at"]
        assert key["payload"] == {"PAYMENT_ID": row.payment_id}
        assert value["payload"]["after"] == {name.upper(): row[name] for name in columns}
        assert (value["payload"]["op"], value["payload"]["before"]) == ("r", None)
        types = {f["field"]: f["type"] for f in value["schema"]["fields"][1]["fields"]}
        assert (types["ACCOUNT_NO"], types["INSTALLMENTS"], types["METHOD"]) == ("double", "int64", "string")
