"""Column functions: each takes and returns pyspark Columns, so they compose
into a single projection that stays inside whole-stage code generation."""
