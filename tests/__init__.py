"""Tests for the paymart library."""
