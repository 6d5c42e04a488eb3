"""Sources and sinks: raw feeds, Parquet/CSV tables and JDBC databases."""
