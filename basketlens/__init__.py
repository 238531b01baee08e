"""basketlens: customer and sales analytics for retail order lines on Apache Spark.

The library turns a line-item order table (one row per product line of an order)
into a one-row-per-customer profile and a set of business reports. Every job is
a lazy DataFrame plan built from Spark SQL functions, so Catalyst prunes
columns, pushes filters into the Parquet scan and plans the shuffles.

Layout:
    sources    -- declared schemas, table readers, the CSV export of the profile
    functions  -- column expressions shared by the jobs (order keys, shares, UTC days)
    operators  -- reusable distributed operators (exact global ranking, tie-aware
                  quantile groups, equal-count tiles, cascaded arg-max, mode, shares)
    plans      -- the customer metrics, scores, profile and business reports
    streaming  -- Structured Streaming versions of ingestion, corrections and totals
    jobs       -- one function per named job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
