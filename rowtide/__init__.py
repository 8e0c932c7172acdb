"""Change-data-capture analytics on Spark.

Row changes are streamed from a database log through a keyed topic into append-only history tables
(Bronze), reduced to current-state tables (Silver) and joined into a denormalized sales table (Gold).
"""

__version__ = "0.1.0"
