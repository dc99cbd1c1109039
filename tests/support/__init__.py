"""Test data and independent reference implementations for computing expected results."""
