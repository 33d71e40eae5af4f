"""Readers and writers for sales data and model file formats."""
