"""Tidemark: change-in-behaviour monitoring of investment-fund trades on Apache Spark."""

from tidemark.plans.monitor import Monitor
from tidemark.settings import ALL, CIB, Period, Scenario, Settings, Windows
from tidemark.sources.folders import Folder
from tidemark.sources.register import Register
from tidemark.sources.stored_table import StoredTable

__all__ = [
    "ALL",
    "CIB",
    "Folder",
    "Monitor",
    "Period",
    "Register",
    "Scenario",
    "Settings",
    "StoredTable",
    "Windows",
]
