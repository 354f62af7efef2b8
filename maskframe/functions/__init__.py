"""Column expressions shared by the jobs: key parsing, RLE validation and decoding, draws."""
