"""Business jobs: staging, identity, dimensions, facts, marketing, reports,
quality, governance, logs, web analytics and review text."""
