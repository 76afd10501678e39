"""Change tracking for adverts and their reports across scrapes."""
