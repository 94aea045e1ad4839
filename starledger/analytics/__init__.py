"""Reports on ratings, products, stored reviews and the message log."""
