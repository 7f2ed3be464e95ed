"""Models trained on the catalog for categories, prices and product attribute names."""
