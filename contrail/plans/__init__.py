"""The jobs: one function per result table, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``. Functions return
a lazy DataFrame; the ``*_job`` functions also write their outputs.
"""
