"""ledgerloom: a PySpark toolkit for building and querying a data warehouse.

Source feeds are loaded into an integrated, insert-only core (Inmon style),
dimensional marts are derived from that core (Kimball style: surrogate keys,
slowly changing dimensions, transaction and snapshot facts), and the marts are
queried and tuned with aggregate tables and file layout.  Every operator is a
function over Spark DataFrames; planning and execution are left to Catalyst.

Sub-packages:

* ``sources``   - readers with declared schemas, increments, publishing, JDBC
* ``functions`` - column expressions for cleaning codes, dates, money, names
* ``operators`` - generic warehouse operators (core, dimensions, facts, OLAP,
  tuning, graphs, windows)
* ``plans``     - the retail-bank warehouse jobs built from those operators
* ``streaming`` - Structured Streaming loaders for the same jobs
"""

__version__ = "0.1.0"
