"""Ready queries over a data folder, the batch jobs and the incremental
report store; each query is a function of (spark, data_dir)."""
