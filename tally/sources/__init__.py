"""Inputs, outputs and the table catalog."""
