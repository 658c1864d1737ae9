"""Ready-to-run jobs and reports.

Each function takes a SparkSession and the folder holding the input tables
(one ``<name>.parquet`` per table) and returns a DataFrame.  Jobs that write
tables do so in a fresh workspace under the session's shared checkpoint
folder and return what they wrote, read back from storage.
"""
