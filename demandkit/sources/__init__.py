"""Typed readers and writers for the ride tables and the experiment inputs."""
