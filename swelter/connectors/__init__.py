"""Clients for the live services. Third-party dependencies are imported lazily."""
