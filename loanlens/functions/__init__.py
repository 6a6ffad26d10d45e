"""Column expressions: cleaning, dates, numbers and text.

Each function returns a Spark Column built from built-in functions, so it
stays inside whole-stage code generation.
"""
