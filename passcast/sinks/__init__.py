"""Writers: JSON landing, partitioned Parquet tables in the catalog, loads."""
