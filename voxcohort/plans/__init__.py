"""End-to-end jobs that chain operators, write their outputs and report rejected records."""
