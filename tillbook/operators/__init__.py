"""Domain-independent distributed operators that tolerate data skew."""
