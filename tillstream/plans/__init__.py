"""All jobs and reports as functions of ``(spark, data_dir)``, where ``data_dir`` contains a snapshot.

Jobs process the snapshot's topic to the end, but write to table copies in the shared checkpoint
directory. This makes each a dry run: it shows the job's effect without modifying the original tables.

Most functions have an accompanying ``.sql`` file that computes the same result in plain DuckDB SQL.
"""
