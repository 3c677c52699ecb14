"""Sources and sinks: landed tables, landed API responses, topic records,
published tables and exports."""
