"""Deduplicate repeated scrapes of home adverts into a ledger of unique homes with Spark."""

from homeledger.plans.market import Market, RefreshedMarket
from homeledger.plans.models import offer_to_sql
from homeledger.plans.refresh import refresh
from homeledger.plans.run import Run
from homeledger.sources.landed import Sources

__all__ = ["Market", "RefreshedMarket", "Run", "Sources", "offer_to_sql", "refresh"]
__version__ = "0.1.0"
