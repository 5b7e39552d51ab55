"""Staging layer: parse raw order files into one clean, typed row per order item."""
