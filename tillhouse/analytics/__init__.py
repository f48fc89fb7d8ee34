"""Reports that complement the marts: orders, trends, products, baskets, customers and approximate metrics."""
