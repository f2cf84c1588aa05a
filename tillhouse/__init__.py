"""A medallion retail warehouse on Spark: raw Bronze, typed Silver, a Gold star schema and reporting queries."""

from tillhouse.operators.cleaning import SilverRules
from tillhouse.operators.constraints import ConstraintError
from tillhouse.plans.runs import Run
from tillhouse.session import build_session
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.star import StarTables
from tillhouse.sources.warehouse import Warehouse, open_tables

__all__ = [
    "ConstraintError",
    "LandingFolder",
    "Run",
    "SilverRules",
    "StarTables",
    "Warehouse",
    "build_session",
    "open_tables",
]
