"""Jobs over a folder of tables: each reads ``<tables_dir>/<name>.parquet`` and returns a DataFrame."""
