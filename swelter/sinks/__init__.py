"""Output sinks: tables, rejects, the record stream, the dashboard and the console."""
