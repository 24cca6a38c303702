"""Analytics for logged bandit, trading and betting decisions. This package does not select actions."""
