"""Job definitions, with one package per domain.

A job is a function that takes `(spark, data_dir)` and returns its main result. Jobs that also write tables accept an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
