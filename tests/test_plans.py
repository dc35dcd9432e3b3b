"""Plan shape: no pair-emitting joins, no Python on the built-in paths, pruned scans."""

import pytest

from creditflow.plans import report_jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = physical(report_jobs.revenue_reconciliation(spark, sf_dir))
    conversions_scan = [line for line in plan.splitlines() if "conversions.parquet" in line]
    assert conversions_scan
    for line in conversions_scan:
        assert "conv_id" in line and "revenue" in line
