"""Runnable jobs.  Each takes a SparkSession and the folder holding the input
tables, runs one piece of the pipeline (writing the tables it is meant to
write under the session's scratch folder) and returns its result as a
DataFrame."""
