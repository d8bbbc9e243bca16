"""Writers for the lake: partitioned Parquet with dynamic overwrite, published table
sets, JSON batch files and quarantine tables."""
