"""Statistical models of expenses and accounting lines, trained and applied on Spark."""
