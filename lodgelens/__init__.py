"""Spark analytics for short-stay rental markets: from raw exports to explainable price models."""

from lodgelens.config import (
    DEFAULT_SETTINGS,
    Limits,
    ModelSettings,
    Settings,
    load_settings,
)
from lodgelens.session import build_session

__all__ = [
    "DEFAULT_SETTINGS",
    "Limits",
    "ModelSettings",
    "Settings",
    "build_session",
    "load_settings",
]
