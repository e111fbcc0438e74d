"""Analytics built on the account dimension and user activity."""
