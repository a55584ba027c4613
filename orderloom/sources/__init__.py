"""Table sources and sinks: data folders, the warehouse, the catalog and a JDBC database."""
