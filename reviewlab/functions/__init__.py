"""Column expressions: text cleaning, labels and seeded keys."""
