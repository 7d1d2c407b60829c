"""Named jobs over a data folder holding the stop, crime and spreadsheet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that store tables write them
under the session's shared folder (``spark.checkpoint.dir``).
"""
