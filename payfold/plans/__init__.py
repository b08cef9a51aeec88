"""Payroll logic: reports, upload loading, the change feed, SQL and bundles."""
