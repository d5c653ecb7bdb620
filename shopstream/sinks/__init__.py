"""Writers of the tables the jobs keep: partitioned Parquet, upserted by key."""
