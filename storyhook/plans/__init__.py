"""Whole jobs. Each takes a session and the folder holding the input tables
(``<data_dir>/<table>.parquet``) and returns a DataFrame; jobs that store a
table write it under the shared folder (``storyhook.session.run_dir``) and
return what they stored, read back."""
