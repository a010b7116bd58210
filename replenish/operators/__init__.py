"""DataFrame operators: order state, line validation, aggregates, policy columns,
keyed merges, constraint checks and distributed ranking."""
