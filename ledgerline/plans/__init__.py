"""Named jobs: each function takes (spark, tables_folder) and returns the job's DataFrame."""
