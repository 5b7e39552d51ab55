"""Business reports on delivery, profit and revenue."""
