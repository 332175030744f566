"""Text corpus jobs: vocabulary, next-word training examples, n-gram models and token posteriors."""
