"""Statistics and machine learning models for the linked bank data. All row-level processing runs in Spark."""
