"""Account health, churn and expansion analytics for seat-based subscriptions, built on Spark."""
