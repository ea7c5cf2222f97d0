"""Message channels and the Structured Streaming jobs that produce to and consume from them."""
