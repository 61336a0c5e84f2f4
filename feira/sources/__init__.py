"""Sources and sinks: declared schemas, table loading, CSV/JSON/JDBC edges and catalog writes."""
