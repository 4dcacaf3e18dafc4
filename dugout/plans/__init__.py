"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the tables (one Parquet
file per table, named as in :data:`dugout.sources.FOLDER_FILES`, plus the
catalog tables), reads what it needs with the declared schemas and returns a
lazy DataFrame. Parameters default to whole-table runs.
"""
