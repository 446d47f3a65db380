"""Jobs: each public function takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a folder holding the panel's Parquet tables.  Jobs compose the
operators of ``panelkit.operators``; jobs that publish or merge tables write
through ``panelkit.sinks``.
"""
