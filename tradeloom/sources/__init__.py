"""Reading raw tables, catalog steps, managed tables and load requests."""
