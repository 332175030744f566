"""Staff data: cleaning, salary statistics and hypothesis tests."""
