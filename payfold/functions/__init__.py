"""Column expressions used by the jobs: cleaning, strict parsing, names and
exact rounding."""
