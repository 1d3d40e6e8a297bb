"""Data quality reports for the provider feed and the stored layers."""
