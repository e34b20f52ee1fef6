"""Column expressions for timestamp arithmetic, text formatting and validation rules."""
