"""Readers for landing files, stored tables and databases."""
