"""Column-level helpers: strict parsing, tokens and letter ranks."""
