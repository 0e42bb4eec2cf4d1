"""Reports on the topic and the tables. Each report takes DataFrames and returns a DataFrame."""
