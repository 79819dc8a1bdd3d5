"""Column expressions for numbers, vectors and linear models, and their matrix counterparts."""
