"""Sources and sinks: input tables, layer tables and API payloads."""
