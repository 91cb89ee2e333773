"""tagtrail: marketing and web analytics jobs for an online shop, built on Spark.

From nested analytics session logs, delivery logs and order tables the package
computes campaign visit attribution, channel funnels (mail, LINE, push and
on-site notices), last-touch item attribution, monthly site reports and
identity/device extracts, and keeps stored tables current with idempotent
refreshes, retention and backfills.

Every job is a function from DataFrames to a DataFrame; writers live in
:mod:`tagtrail.operators.refresh` and :mod:`tagtrail.sources.files`.
"""

__all__ = ["config", "session"]
