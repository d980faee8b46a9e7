"""Column expressions: text cleaning, dates, addresses and scoring rules."""
