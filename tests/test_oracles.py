"""Each invoice job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from ledger_audit.plans import audit, jobs, oracles
from tests.conftest import as_rows, data_dir, same_bag

ORDERED = {"vendor_frequency", "risk_report", "risk_distribution", "vendor_date_density",
           "frequent_vendor_list", "amount_histogram", "preview_invoices", "audit_seeded_ledger",
           "full_audit", "write_risk_report", "fault_recall", "vendor_name_variants", "late_load_report"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in ("invoices", "lineitem", "orders", "supplier"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables}/{table}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(oracles.BY_QUERY))
def test_job_matches_reference_sql(spark, tables, duck, name):
    job = getattr(jobs, name, None) or getattr(audit, name)
    got = job(spark, tables)
    want_rel = duck.sql(oracles.BY_QUERY[name])
    assert [c.lower() for c in got.columns] == [c.lower() for c in want_rel.columns]
    got_rows = got.collect()
    want_rows = want_rel.fetchall()
    assert len(got_rows) == len(want_rows)
    if name in ORDERED:
        assert as_rows(got_rows) == as_rows(want_rows)
    else:
        assert same_bag(got_rows, want_rows)
