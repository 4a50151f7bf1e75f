"""Job entry points. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write data also accept an ``output`` path. If it is omitted, they write to a new
directory under ``spark.checkpoint.dir``.
"""
