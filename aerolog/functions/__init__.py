"""Column expressions shared by the operators: JSON fields, time text, cell text."""
