"""Tests for the riskmart library."""
