"""Jobs that process requests to a rule-based assistant."""
