"""Reusable DataFrame operators, independent of any dataset's tables, columns or paths."""
