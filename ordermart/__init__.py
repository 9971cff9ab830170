"""ordermart: order-line ETL on Apache Spark.

Raw CSV order lines land in a folder, are appended to a raw (bronze) table,
cleaned into one row per order line (silver) and summarised into marts
(gold).  Everything is expressed with the DataFrame API so Catalyst plans
the scans, shuffles and joins.
"""

__version__ = "0.1.0"
