"""Customs-trade analytics on Spark.

The package turns landed customs extracts (monthly CSV files in mixed
encodings and annual partner workbooks) into clean fact tables, keeps them
current as new files arrive, and answers supply-chain questions over them:
trailing-twelve-month scorecards, partner dependency, rankings, unit values
and importer/exporter comparisons.

Layout:

* ``sources``    -- landed tables, raw-file scans and fact stores
* ``functions``  -- column expressions (codes, periods, measures, labels)
* ``operators``  -- reusable DataFrame operators (top-N, shares, fill-down)
* ``plans``      -- the monthly and annual jobs and reports
* ``streaming``  -- incremental refresh of the facts as files land
* ``jobs``       -- one runnable job per report, taking a tables folder
"""

__version__ = "0.1.0"
