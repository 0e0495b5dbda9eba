"""Spark jobs for maintaining and reporting on a register of parents, children and attendance."""

__version__ = "0.1.0"
