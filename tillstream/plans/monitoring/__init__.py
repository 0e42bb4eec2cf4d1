"""Health reports for the topic, the ingestion jobs and the tables."""
