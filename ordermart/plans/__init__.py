"""Jobs and queries: each query function takes (spark, folder of input tables)."""
