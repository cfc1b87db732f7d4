"""Exact decimal arithmetic for amounts and rates.

Amounts are decimal(23,8) and rates decimal(14,8), so amount x rate is an
exact decimal(38,16); casting it back to decimal(23,8) rounds once, half away
from zero. Every literal is typed so that no expression silently widens and
loses scale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.schemas import ASSET, LIABILITY, MONEY, RATE


def zero_money() -> Column:
    return F.lit(Decimal(0)).cast(MONEY)


def unit_rate() -> Column:
    """The default rate of 1, typed as a rate so products keep their scale."""
    return F.lit(Decimal(1)).cast(RATE)


def to_money(col: Column) -> Column:
    """Cast to decimal(23,8); raises on overflow under ANSI mode."""
    return col.cast(MONEY)


def in_roubles(amount: Column, rate: Column) -> Column:
    """amount x rate (1 when the rate is missing), rounded once to 8 places.

    A NULL amount stays NULL.
    """
    return (to_money(amount) * F.coalesce(rate.cast(RATE), unit_rate())).cast(MONEY)


def signed_change(char_type: Column, debit: Column, credit: Column) -> Column:
    """Net change of a balance by account type.

    Asset: debit - credit; liability: credit - debit; missing amounts count 0.
    Any other type, Latin "A" included, gives NULL.
    """
    d = F.coalesce(debit, zero_money())
    c = F.coalesce(credit, zero_money())
    return F.when(char_type == F.lit(ASSET), d - c).when(char_type == F.lit(LIABILITY), c - d)


def is_known_type(char_type: Column) -> Column:
    """True for an asset or liability type, False otherwise (never NULL)."""
    return F.coalesce(char_type.isin(ASSET, LIABILITY), F.lit(False))
