"""Column expressions for dates, data cleaning, validation rules, measures and text."""
