"""Predefined queries over a dataset directory.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries expressible in SQL have
a ``*_SQL`` constant with the DuckDB equivalent; the tests compare the two results. Queries that
write data use a new directory under ``spark.checkpoint.dir`` and return the output read back
from it. Any tables they create are registered in the catalog under unique names.
"""
