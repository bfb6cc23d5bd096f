"""Sources and sinks: declared-schema readers, increments, publishing, JDBC."""
