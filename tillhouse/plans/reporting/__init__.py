"""Daily business reports."""
