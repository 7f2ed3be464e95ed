"""Column expressions and the lightweight page parser used by the HTML parsing step."""
