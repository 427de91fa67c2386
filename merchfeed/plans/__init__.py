"""End-to-end job pipelines that compose operators and read and publish state."""
