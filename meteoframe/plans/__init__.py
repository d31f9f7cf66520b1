"""Jobs: each takes (spark, tables_dir, **parameters) and returns a lazy DataFrame."""
