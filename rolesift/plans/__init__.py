"""Named queries over a data folder. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

A query runs operators and jobs on the tables in ``sources.data_folder`` with the default settings.
Any files it produces are written to new folders in the session's shared scratch space.
"""
