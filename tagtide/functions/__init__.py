"""Column expressions for tags, times, numbers, JSON and arithmetic."""
