"""Column expressions shared by all models: text cleaning, dates, exact money arithmetic and measures."""
