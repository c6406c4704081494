"""Column expressions: text, numbers, title specs and family rules."""
