"""Column expressions shared by the operators: cell typing, money, calendar and payload typing."""
