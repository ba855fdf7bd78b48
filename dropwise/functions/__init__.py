"""Column expressions: strict value parsing, path parsing and letter-shift masking."""
