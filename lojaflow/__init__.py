"""lojaflow: retail ERP analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - reading the ERP tables, JSON logs and fetched web payloads; keyed merges into stored tables.
* ``functions`` - column expressions shared by the operators (windows, sums, money parsing, text rendering).
* ``operators`` - DataFrame-in, DataFrame-out business operators (sales, audit, fiscal, tax, prices, catalog,
  replication, reconciliation).
* ``plans``     - runnable jobs: read the tables under a data folder and run one operator chain.
* ``streaming`` - Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
