"""Jobs: calendar upkeep, loads, reconciliation, audits, views and the
(spark, tables folder) entry points that tie operators to stored tables."""
