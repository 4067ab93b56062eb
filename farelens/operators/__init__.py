"""Distributed DataFrame operators, parameterized by column name and independent of trip data."""
