"""Readers of the social-network tables and their clean base relations."""
