"""Tests for the starloom library."""
