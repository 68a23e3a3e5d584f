"""Column expressions: JSON payload codecs and time formatting."""
