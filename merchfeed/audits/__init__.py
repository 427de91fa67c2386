"""Data quality checks and reports on what the exports will send, drop or misinterpret."""
