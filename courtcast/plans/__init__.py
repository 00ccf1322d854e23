"""Batch jobs.

Each job takes a SparkSession and the folder of input tables, and returns a DataFrame. Jobs that
persist tables write them under ``out_dir``, by default a new folder in the cluster's shared folder.
"""
