"""ledgerline: shop analytics jobs on Spark.

Turns raw customer, order and payment tables into tested, business-ready
tables: staging views, an incrementally maintained payment rollup, order
facts and a customer dimension with sequencing and running lifetime value,
type-2 order history, data-quality checks, table reconciliation and
calendars.  Everything is expressed with the DataFrame API so Catalyst plans
and distributes the work.
"""

__version__ = "0.1.0"
