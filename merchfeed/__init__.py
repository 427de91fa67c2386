"""Incremental exports of planning workbooks and marketplace articles, built on Spark."""

__version__ = "0.1.0"
