"""Table schemas, typed readers and the append-only stores jobs write to."""
