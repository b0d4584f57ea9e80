"""End-to-end jobs over a folder of Parquet tables.

Every public function here takes ``(spark, folder)`` -- the folder holding the
input tables (``readings.parquet``, ``messages.parquet``, ...) -- plus
keyword parameters with the data set's defaults, and returns a DataFrame.
Jobs whose purpose is to store a table write it under the session's shared
storage folder (``wattflow.session.storage_root``) and return the table as
read back.  The SQL constants next to them state the same results for DuckDB
and serve as independent checks in the tests.
"""
