"""DataFrame operators: pure functions from DataFrames to a DataFrame, shared
by the batch jobs and the streaming queries."""
