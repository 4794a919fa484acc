"""Column expressions: name keys, token scores and field cleaning."""
