"""Brute-force reference implementations, in plain Python, of the queries that have no SQL equivalent."""
