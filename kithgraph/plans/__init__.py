"""End-to-end batch jobs.

Every job is a function `job(spark, data, ...)` that returns a DataFrame. `data` is an input folder
or one path per input (see `kithgraph.sources.dataset`). Jobs that write files take an `output`
folder, which defaults to a scratch folder that exists for the lifetime of the application.
"""
