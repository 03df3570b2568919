"""Predefined queries over a data directory, each with the signature ``(spark, data_dir)``.

The directory contains the tables defined in `stemwood.sources.tables`. Queries write any results
or reports to a new subdirectory of ``spark.checkpoint.dir``. To choose the output path, call the
underlying job in `stemwood.plans` or `stemwood.streaming` directly.
"""
