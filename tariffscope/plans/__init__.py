"""The monthly and annual jobs and their reports."""
