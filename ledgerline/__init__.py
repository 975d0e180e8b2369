"""ledgerline: Spark jobs that turn raw back-office feeds into clean, ordered, enriched tables.

The library is a set of ``DataFrame -> DataFrame`` operators:

* ``operators.mapping``   declarative rules that reshape flat rows into nested records
* ``operators.filters``   time cut-offs, run modes and typed filter values
* ``operators.catalog``   search-index field definitions flattened to ``path -> type``
* ``operators.feeds``     header/trailer framed feed files validated row by row
* ``operators.hlc``       hybrid-logical-clock event IDs and a total event order
* ``operators.refdata``   instrument reference data rolled up and resolved
* ``streaming``           the same work as Structured Streaming jobs

``plans`` wires the operators to the input tables, one function per named job.
"""

__version__ = "0.1.0"
