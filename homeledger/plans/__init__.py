"""The core tables, from staged sources to the stock and flow reports, and their refresh."""
