"""End-to-end jobs: read the inputs, run a plan, write any outputs, and return the result.

Every job takes ``(spark, source)`` and keyword options, where the source is a folder of Parquet tables or
``catalog:<database>``. Jobs that write output take a ``target``, which defaults to a new folder under
``spark.checkpoint.dir``. Each public function here is also a subcommand of
``python -m shoptrail``.
"""
