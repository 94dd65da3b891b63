"""The warehouse star schema and its table loads, mart refresh and data quality checks."""
