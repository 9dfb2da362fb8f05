"""Named jobs over a data folder.

Every job takes ``(spark, data_dir, ...)``: it reads the raw tables under
``data_dir`` with fixed schemas and returns a lazy DataFrame (jobs that must
persist tables write them first and return the stored result).
"""
