"""Data marts for sales, restaurants, customers, promotions and payments."""
