"""Domain-agnostic DataFrame operators, parameterised by column name."""
