"""Ready-to-run jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write tables also accept ``out_dir``. If omitted, they write to a new subdirectory of the
cluster's shared directory. If set, a rerun overwrites or resumes from the existing output.
"""
