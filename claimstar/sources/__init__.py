"""I/O for Parquet tables, CSV exports, the warehouse and shared scratch storage."""
