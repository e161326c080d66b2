"""Table-level jobs built from DataFrame joins, aggregations and array expressions."""
