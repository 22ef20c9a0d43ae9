"""Table constraints implemented as queries, since Parquet does not enforce them."""
