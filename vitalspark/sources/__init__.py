"""Readers and writers for files, stored tables and SQL warehouses."""
