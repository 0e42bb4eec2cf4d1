"""Additional streaming jobs that maintain live views of the topic."""
