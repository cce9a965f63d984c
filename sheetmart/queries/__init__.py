"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take an `output_dir`, the root directory of a `Warehouse`. If it is
omitted, they write to temporary storage that lasts for the lifetime of the application.
"""
