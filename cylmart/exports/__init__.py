"""Monthly exports: CSV fact tables for analysts (gold) and wide Parquet extracts for data scientists (work)."""
