"""Sources and sinks: landed tables, text drops, silver and gold storage."""
