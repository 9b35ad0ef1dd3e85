"""Layered claims analytics on Spark: ingest raw feeds, maintain a denormalized claims table and publish reports."""

import logging

from claimstrata.jobs.lake import Lake
from claimstrata.session import build_session
from claimstrata.settings import Feed, Gates, Settings, Storage, load_settings

__all__ = [
    "Feed",
    "Gates",
    "Lake",
    "Settings",
    "Storage",
    "build_session",
    "load_settings",
]

logging.getLogger(__name__).addHandler(logging.NullHandler())
