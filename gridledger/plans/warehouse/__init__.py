"""Build published tables from the result history, and audit both."""
