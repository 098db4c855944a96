"""Intermediate tables for tracing an unexpected feature value or forecast back to its inputs."""
