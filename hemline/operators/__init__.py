"""Generic DataFrame operators, independent of the price, stock and card business logic."""
