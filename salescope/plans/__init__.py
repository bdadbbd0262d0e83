"""Batch jobs.

Each job takes input DataFrames and an output directory. It writes each result to a subdirectory,
then reads the results back and returns them keyed by subdirectory name. Any job can be safely
rerun after an interruption.
"""
