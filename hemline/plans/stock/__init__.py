"""Stock in the central warehouse and in the stores."""
