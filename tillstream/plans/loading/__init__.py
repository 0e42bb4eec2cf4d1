"""Publishing and the three ingestion jobs, including late data, restart and crash recovery scenarios."""
