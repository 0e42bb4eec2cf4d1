"""Order-event ingestion and analytics on PySpark.

A topic of JSON order events feeds a raw table, an event log and a per-minute sales mart. The
packages, from lowest to highest level:

* ``functions``: column expressions.
* ``operators``: skew-resistant DataFrame transformations.
* ``sources`` and ``tables``: message sources and table storage.
* ``streaming``: Structured Streaming jobs.
* ``jobs``: batch jobs that publish, repair or consolidate data.
* ``reports`` and ``models``: analytical queries over the topic and the tables.
* ``plans``: entry points for running each job and report on a snapshot folder.
"""

__version__ = "0.2.0"
