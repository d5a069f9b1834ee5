"""Analyses of the stored rates."""
