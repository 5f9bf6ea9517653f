"""Column expressions for value parsing, CSV handling, common metrics and display labels."""
