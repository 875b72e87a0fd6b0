"""Test helpers: result comparisons, synthetic tables and brute-force reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
