"""Ready-to-run jobs over a folder of the mart's input tables.

Each job takes a SparkSession and the folder holding the tables
(``trip_records``, ``trip_records_v2``, ``stored_fact``, ``extract_catalog``,
``landing_listing``, one Parquet file or folder each) and returns a
DataFrame. Jobs that write tables write them below the session's shared
checkpoint folder, in a fresh location per run.
"""
