"""Named queries over a data folder, each a function ``(spark, data_dir) -> DataFrame``.

See `data_folder` for the folder layout. A query that wraps a job runs it in a new temporary directory and returns
the job's output. ``sql/<name>.sql`` is an independent reference implementation used by the tests.
"""
