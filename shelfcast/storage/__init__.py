"""Storage for job outputs: Parquet tables, the model registry and the shared workspace directory."""
