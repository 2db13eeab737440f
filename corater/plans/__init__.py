"""Named queries over a data folder.

Each query is a function of (spark, data_dir) that applies the operators and takes any other settings as keyword
arguments. Queries that write data accept an `output` folder, which defaults to a new folder under the shared
checkpoint folder. Companion `*_sql` modules provide reference SQL for the default settings, which the tests use
to verify the results.
"""
