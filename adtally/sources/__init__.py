"""Read source files and input tables, and store results."""
