"""Review ingestion and export jobs, input schemas and storage layout."""
