"""DataFrame-to-DataFrame operators of the ingestion and analytics jobs."""
