"""Jobs: read the commit tables from a folder, run an operator, return a DataFrame.

Each public function takes ``(spark, data_dir)`` plus keyword parameters with
documented defaults.  ``data_dir`` holds one Parquet file or folder per table
(``commits``, ``commit_records``, ``repos``, ``api_pages``, ``raw_commits``).
"""
