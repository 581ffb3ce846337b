"""Audits of loaded CSV export records against reference SQL over the same records."""

from __future__ import annotations

import duckdb
import pytest

from ledger_audit.plans import audit, oracles
from tests.conftest import as_rows, data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(spark, tables):
    records = audit.load_ledger(spark, tables).records.toPandas()
    con = duckdb.connect()
    con.register("records", records)
    return con


@pytest.mark.parametrize(
    "job, sql",
    [
        (audit.audit_from_csv_exports, oracles.EXPORT_RECORDS_AUDIT),
        (audit.per_file_audit, oracles.EXPORT_RECORDS_AUDIT_PER_FILE),
    ],
)
def test_export_audit_matches_sql(spark, tables, duck, job, sql):
    got = job(spark, tables).collect()
    want = duck.sql(sql).fetchall()
    assert as_rows(got) == as_rows(want)
