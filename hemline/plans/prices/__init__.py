"""Shop prices and purchase costs: the price base, its history and its margins."""
