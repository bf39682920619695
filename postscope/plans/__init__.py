"""Jobs that wire the given tables to the operators, one per named query."""
