"""Sources and sinks: tables, landed feed documents, staging files, JDBC."""
