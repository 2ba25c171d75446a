"""cargosight: CRM analytics for a freight forwarder, as Spark DataFrame jobs.

The package turns the forwarder's tables (users, customers, freight orders, fee
lines, notes, audit trail, change feed and raw spreadsheet exports) into reports,
per-user datasets, bulk change jobs with an audit trail, and a workbook import.
Every operator is a pure function from DataFrames to DataFrames; nothing reads
the wall clock (``as_of`` and ``now`` are parameters) and nothing collects a
table to the driver.

Sub-packages:

* ``functions`` - Column expressions (match keys, parsing, display formats).
* ``sources``   - typed table readers, workbook readers, table writers.
* ``operators`` - reports, search, visibility, changes, audit, import.
* ``plans``     - end-to-end jobs that compose operators and write results.
* ``streaming`` - the continuously appended audit trail.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
