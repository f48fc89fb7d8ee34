"""Data layer for the sales dashboard: filters, six panels and precomputed KPIs."""
