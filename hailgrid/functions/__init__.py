"""Column builders: codes, measures, colours and exact geometric predicates."""
