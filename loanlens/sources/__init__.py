"""Reading statements: Parquet tables, CSV files, databases, warehouses and topics."""
