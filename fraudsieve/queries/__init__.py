"""Predefined queries that use the default settings.

Each is a function of ``(spark, data_dir)``, where ``data_dir`` contains the input tables as
``<name>.parquet``. Queries that write output use a scratch folder under
``spark.checkpoint.dir``; to keep that output, call the job in ``fraudsieve.plans`` with your own paths.
"""
