"""Job definitions. Each job reads input tables, runs operators or models, writes any outputs and returns its result.

A job is called as ``job(spark, data)``, where ``data`` is a folder of input tables stored as Parquet or as delimited
text with a header (see ``slatewise.sources.tables``). Jobs that write files accept an ``output`` folder, which
defaults to a new folder under ``spark.checkpoint.dir``.
"""
