"""Column expressions for amounts, periods, text and links. All of them stay in the query plan."""
