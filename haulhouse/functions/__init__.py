"""Column expressions for the company's calendar, pay rules and text cleaning."""
