"""Column expressions that implement the business logic."""
