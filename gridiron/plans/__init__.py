"""Named jobs.

Each job takes a ``SparkSession`` and the ``root`` folder holding the tables
(``<root>/<table>.parquet``), plus its own parameters with defaults, and
returns a DataFrame.  Jobs that write tables also take an output folder.
"""
