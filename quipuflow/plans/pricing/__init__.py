"""Pricing of index-linked maintenance contracts for vehicle fleets."""
