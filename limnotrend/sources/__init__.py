"""Readers for tables and delivered files, and writers for tables and deliveries."""
