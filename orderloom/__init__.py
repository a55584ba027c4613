"""Order ingestion and sales analytics on PySpark.

Ingests captured console pages, order records and CSV exports into current-state order, contact and line tables,
and builds reports, audits and models on top of them.
"""

__version__ = "0.1.0"
