"""Domain-independent DataFrame operations that handle key skew."""
