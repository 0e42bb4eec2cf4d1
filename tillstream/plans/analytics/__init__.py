"""Reports on sales, orders, products and customers."""
