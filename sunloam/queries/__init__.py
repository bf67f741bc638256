"""Named queries over a directory of input tables.

Each query takes a Spark session and the input directory, and returns a DataFrame. Queries that
write tables also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
