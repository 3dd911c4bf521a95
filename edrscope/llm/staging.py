"""Intermediate tables in the folder that the cluster shares."""

from edrscope.session import staged

__all__ = ["staged"]
