"""Column expressions for the business rules and arithmetic shared by the operators."""
