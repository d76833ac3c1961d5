"""shelfwise: inventory replenishment analytics on Apache Spark.

From point-of-sale and supplier invoices, a two-site stock ledger and pack
sizes, the library forecasts each product's daily demand, sets a safety
stock, picks the supplier with the best current price, fits the shortfall to
orderable packs and writes a costed purchase report.  Every step is a plain
``DataFrame -> DataFrame`` function built from Spark's native expressions, so
the whole report is one lazy plan that Catalyst optimises end to end.

Subpackages:

* ``functions`` - column expressions (id padding, day-first dates, decimal
  commas, money rounding, top-1-per-group keys).
* ``sources``   - readers for the source tables, the semicolon feed files and
  relational databases over JDBC.
* ``operators`` - extracts, stock balances, forecasts, supplier choice, pack
  fitting and the purchase plan.
* ``plans``     - end-to-end jobs: the report run, scenario runs, backtests,
  exports and incremental merges.
* ``streaming`` - Structured Streaming jobs that keep the daily sales, stock
  and supplier tables current.
"""

__version__ = "0.1.0"
