"""Readers for the stored tables and the raw text inputs."""
