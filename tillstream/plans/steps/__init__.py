"""Individual ingestion steps, for inspecting the effect of each on a snapshot."""
