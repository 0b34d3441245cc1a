"""Storage layer: intermediate files, versioned Parquet tables and keyed stores."""
