"""Domain-agnostic DataFrame-to-DataFrame operators. Column names are passed as arguments."""
