"""Jobs: each reads the log tables of a folder and returns its result DataFrame.

Every job takes ``(spark, tables_dir)`` and keyword options.  Jobs that publish
results write them under the shared folder (see :mod:`logloom.sources.locations`)
and return the written version.
"""
