"""Column expressions: id cleaning, date and time parsing, codes and statistics."""
