"""Column-level building blocks: exact money, calendar and contact helpers."""
