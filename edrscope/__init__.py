"""Traffic analytics for mobile-network HTTP event data records (EDRs) on Spark.

The package is organised the way a Spark job is built:

* ``functions``  -- column expressions (domain, content category, shares, UTC time parts)
* ``operators``  -- ``DataFrame -> DataFrame`` steps (filters, enrichment, totals, ranking,
                    de-duplication, sessions, validation)
* ``sources``    -- reading the log, the gateway rule file and the content dictionary, and
                    writing partitioned report tables
* ``plans``      -- the reports and analyses composed from the operators
* ``streaming``  -- the same reports as Structured Streaming queries
* ``jobs``       -- ``(spark, data_dir)`` entry points that bind tables by name and run a plan

Everything runs as built-in Spark expressions so whole-stage code generation covers the hot
path; no Python UDF touches a log row.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
