"""Column expressions shared by all jobs: calendar parts, money and text."""
