"""One example per source, sink, operator and function, each a small query over the full bank tables."""
