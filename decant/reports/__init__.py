"""Reports on sales trends, products, buyers and churn that supplement the two business views."""
