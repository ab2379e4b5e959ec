"""Named queries over a data directory. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

Queries are grouped by subject in each subpackage's ``queries`` module, and only connect input tables to operators. An
adjacent ``.sql`` file of the same name provides a reference implementation for the tests (see ``statements``). Queries
that persist their result write to ``output_dir``, which defaults to a new directory in the cluster's shared storage.
"""
