"""Readers, validators and writers for the raw inputs."""
