"""Column expressions shared by the operators: periods, money, JSON and tariff tests."""
