"""Models trained on order history: churn, customer value, demand, segments and review ratings."""
