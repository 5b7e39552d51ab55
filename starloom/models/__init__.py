"""Statistical and machine learning models for delivery, fraud, revenue and customers."""
