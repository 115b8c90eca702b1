"""Ready-made jobs over the HR, CRM and delivery tables, built on the job runner.

Each function takes a Spark session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame, unless it must
write and read back, in which case it writes under the shared checkpoint
folder and returns what it reads back.
"""
