"""Small statistical models, fitted with aggregations and applied with joins, entirely in Spark."""
