"""Readers for source tables and for report files already delivered."""
