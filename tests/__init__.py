"""Tests for the swelter package."""

import pytest

pytest.register_assert_rewrite("tests.comparison")
