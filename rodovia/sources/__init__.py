"""Where data comes from and goes to: managed Parquet tables, JDBC, and the operator APIs."""
