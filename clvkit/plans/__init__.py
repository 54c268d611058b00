"""Jobs over stored tables: one function per named query, each ``(spark, data_dir)``.

``data_dir`` is a folder holding the tables as ``<name>.parquet``.  Jobs that
write tables put them under the dataset's folder in the workspace (see
``clvkit.workspace``) and return what they wrote, read back from storage.
"""
