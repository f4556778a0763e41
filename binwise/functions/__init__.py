"""Column expressions: code parsing, stamps and guarded arithmetic."""
