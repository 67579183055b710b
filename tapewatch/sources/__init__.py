"""Sources and sinks: tables, message logs and notification receivers."""
