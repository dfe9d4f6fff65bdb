"""Column functions: keys, presence tests, time parsing and the business rules."""
