"""Column expressions for raw value parsing, racing rules, countries, geography and nested types."""
