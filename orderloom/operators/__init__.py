"""DataFrame transformations for the ingestion pipeline."""
