"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that publish files also take ``output_dir``, which defaults to the cluster's shared working storage.
"""
