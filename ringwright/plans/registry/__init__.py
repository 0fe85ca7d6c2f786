"""Reports on registry structures, duplicates and ids."""
