"""Tests for the library. All rows, symbols and corrupted messages are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.compare")
