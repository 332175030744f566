"""Evaluation of deployed models and of training runs from their logs."""
