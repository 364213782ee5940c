"""Sources and sinks: the raw lake layouts, master extracts and JDBC master tables."""
