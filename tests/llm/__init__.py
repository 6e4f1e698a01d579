"""Tests for the corpus operators. All text and personal data in them is synthetic."""
