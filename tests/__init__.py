"""Tests for the merchfeed library."""
