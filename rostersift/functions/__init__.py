"""Column expressions for rules that apply to a single value."""
