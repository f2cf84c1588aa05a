"""Entry points for every job and report, each with the signature ``query(spark, data_dir)``.

``data_dir`` is a warehouse root or a folder of ``<table>.parquet`` files, and is never modified. Queries that
write use a sandbox warehouse under ``spark.checkpoint.dir``, seeded from those tables, and return the data
written there. To modify a real warehouse, run the steps in ``tillhouse.plans`` instead.
"""
