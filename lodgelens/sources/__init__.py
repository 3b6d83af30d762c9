"""Readers for a market's input files and tables, and the warehouse that stores job outputs."""
