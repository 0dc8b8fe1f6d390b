"""Readers: landed batch tables, stored raw tables and captured payloads."""
