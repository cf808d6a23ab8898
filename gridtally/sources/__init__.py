"""Reading the input tables, and writing Parquet and catalog tables."""
