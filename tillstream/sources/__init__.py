"""Message and event sources: topics, snapshots, replays and a synthetic data generator."""
