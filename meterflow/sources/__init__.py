"""Inputs: landing area, delivered files and conforming them by name."""
