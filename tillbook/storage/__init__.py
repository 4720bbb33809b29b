"""Storage for results: bronze, silver and gold tables, key-based updates to them, and shared scratch space."""
