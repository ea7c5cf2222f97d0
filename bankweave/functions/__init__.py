"""Column expressions: text cleaning, numbers, encodings, delimited lines, JSON and name similarity."""
