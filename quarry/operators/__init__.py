"""DataFrame transforms: relational blocks, keyed merges, history and checks."""
