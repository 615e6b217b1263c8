"""Jobs: each takes (spark, tables_dir), reads the input tables from that
folder, runs one plan and returns its result as a DataFrame. Jobs that
publish a table write it under the session's warehouse folder first and return
what was committed."""
