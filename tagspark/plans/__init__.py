"""Ready-made jobs over a folder of Parquet tables.

Each job is a function ``job(spark, data_dir) -> DataFrame`` that reads the tables it needs
from ``data_dir`` (``<data_dir>/<table>.parquet``), runs one operation from
:mod:`tagspark.operators`, writes any new table state to the session's state folder and
returns the result.
"""
