"""The shop's catalogue: categories, products, reviews and orders, and the API requests that change them."""
