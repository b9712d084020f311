"""Query-level jobs over whole tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<name>.parquet`` per table) and returns
its result lazily; nothing is collected to the driver.  Streaming jobs run a
bounded stream to completion in the session's checkpoint folder and return
what their sink holds.
"""
