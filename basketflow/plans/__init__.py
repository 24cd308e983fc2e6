"""Queries over a data folder: each function takes (spark, data_dir, **parameters) and returns a DataFrame.

Job functions also accept an ``output_dir``; when given they publish their
tables there, otherwise they only return the result.
"""
