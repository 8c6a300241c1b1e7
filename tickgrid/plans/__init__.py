"""Whole jobs composed from the operators.

Every job function takes ``(spark, tables_dir)``: ``tables_dir`` is a folder
holding the input tables as ``<name>.parquet``. Jobs that write files put
them in a fresh folder under the session's shared checkpoint folder.
"""
