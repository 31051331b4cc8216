"""Column expressions shared by the operators: parsing, calendar, numbers, geometry."""
