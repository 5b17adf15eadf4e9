"""Customer behaviour: retention, time between requests, and churn."""
