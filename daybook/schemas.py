"""Declared schemas of the ledger tables.

Three layers: ``ds`` holds the source tables as loaded, ``dm`` the marts the
jobs build, ``logs`` the run log. Every read names its schema explicitly; no
schema is ever inferred from data.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import types as T

# Account types as stored in char_type / characteristic: Cyrillic capital
# letters A (U+0410, asset) and Pe (U+041F, liability). The Latin "A" that
# looks the same is not a valid type.
ASSET = "А"
LIABILITY = "П"

# Numeric codes of the rouble: the current ISO code and the legacy one.
HOME_CURRENCY_CODES = ("643", "810")

MONEY = T.DecimalType(23, 8)
RATE = T.DecimalType(14, 8)

# An open-ended validity interval ends on this day.
OPEN_END = date(9999, 12, 31)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of one table: columns, NOT NULL columns, key, lengths."""

    layer: str
    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    date_column: str | None = None

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.name}"


FT_POSTING_F = TableSpec(
    "ds",
    "ft_posting_f",
    _struct(
        ("oper_date", T.DateType()),
        ("credit_account_rk", T.LongType()),
        ("debet_account_rk", T.LongType()),
        ("credit_amount", MONEY),
        ("debet_amount", MONEY),
    ),
    not_null=("oper_date", "credit_account_rk", "debet_account_rk"),
    date_column="oper_date",
)

FT_BALANCE_F = TableSpec(
    "ds",
    "ft_balance_f",
    _struct(
        ("on_date", T.DateType()),
        ("account_rk", T.LongType()),
        ("currency_rk", T.LongType()),
        ("balance_out", MONEY),
    ),
    not_null=("on_date", "account_rk"),
    primary_key=("on_date", "account_rk"),
    date_column="on_date",
)

MD_ACCOUNT_D = TableSpec(
    "ds",
    "md_account_d",
    _struct(
        ("data_actual_date", T.DateType()),
        ("data_actual_end_date", T.DateType()),
        ("account_rk", T.LongType()),
        ("account_number", T.StringType()),
        ("char_type", T.StringType()),
        ("currency_rk", T.LongType()),
        ("currency_code", T.StringType()),
    ),
    not_null=(
        "data_actual_date",
        "data_actual_end_date",
        "account_rk",
        "account_number",
        "char_type",
        "currency_rk",
        "currency_code",
    ),
    primary_key=("data_actual_date", "account_rk"),
    max_lengths={"account_number": 20, "char_type": 1, "currency_code": 3},
)

MD_CURRENCY_D = TableSpec(
    "ds",
    "md_currency_d",
    _struct(
        ("currency_rk", T.LongType()),
        ("data_actual_date", T.DateType()),
        ("data_actual_end_date", T.DateType()),
        ("currency_code", T.StringType()),
        ("code_iso_char", T.StringType()),
    ),
    not_null=("currency_rk", "data_actual_date"),
    primary_key=("data_actual_date", "currency_rk"),
    max_lengths={"currency_code": 3, "code_iso_char": 3},
)

MD_EXCHANGE_RATE_D = TableSpec(
    "ds",
    "md_exchange_rate_d",
    _struct(
        ("data_actual_date", T.DateType()),
        ("data_actual_end_date", T.DateType()),
        ("currency_rk", T.LongType()),
        ("reduced_cource", RATE),
        ("code_iso_num", T.StringType()),
    ),
    not_null=("data_actual_date", "currency_rk"),
    primary_key=("data_actual_date", "currency_rk"),
    max_lengths={"code_iso_num": 3},
)

MD_LEDGER_ACCOUNT_S = TableSpec(
    "ds",
    "md_ledger_account_s",
    _struct(
        ("chapter", T.StringType()),
        ("chapter_name", T.StringType()),
        ("section_number", T.IntegerType()),
        ("section_name", T.StringType()),
        ("subsection_name", T.StringType()),
        ("ledger1_account", T.IntegerType()),
        ("ledger1_account_name", T.StringType()),
        ("ledger_account", T.IntegerType()),
        ("ledger_account_name", T.StringType()),
        ("characteristic", T.StringType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
    ),
    not_null=("ledger_account", "start_date"),
    primary_key=("start_date", "ledger_account"),
    max_lengths={
        "chapter": 1,
        "chapter_name": 16,
        "section_name": 22,
        "subsection_name": 21,
        "ledger1_account_name": 47,
        "ledger_account_name": 153,
        "characteristic": 1,
    },
)

DM_ACCOUNT_TURNOVER_F = TableSpec(
    "dm",
    "dm_account_turnover_f",
    _struct(
        ("on_date", T.DateType()),
        ("account_rk", T.LongType()),
        ("credit_amount", MONEY),
        ("credit_amount_rub", MONEY),
        ("debet_amount", MONEY),
        ("debet_amount_rub", MONEY),
    ),
    date_column="on_date",
)

DM_ACCOUNT_BALANCE_F = TableSpec(
    "dm",
    "dm_account_balance_f",
    _struct(
        ("on_date", T.DateType()),
        ("account_rk", T.LongType()),
        ("balance_out", MONEY),
        ("balance_out_rub", MONEY),
    ),
    date_column="on_date",
)

# Written by the revaluation job alone, so not among the tables that every warehouse starts with.
DM_ACCOUNT_REVALUATION_F = TableSpec(
    "dm",
    "dm_account_revaluation_f",
    _struct(
        ("on_date", T.DateType()),
        ("account_rk", T.LongType()),
        ("currency_rk", T.LongType()),
        ("char_type", T.StringType()),
        ("balance_out", MONEY),
        ("revalued_rub", MONEY),
        ("change_rub", T.DecimalType(25, 8)),
    ),
    date_column="on_date",
)

_F101_MEASURES = [
    f"{measure}_{suffix}"
    for measure in ("balance_in", "turn_deb", "turn_cre", "balance_out")
    for suffix in ("rub", "val", "total")
]

_F101_SCHEMA = _struct(
    ("from_date", T.DateType()),
    ("to_date", T.DateType()),
    ("chapter", T.StringType()),
    ("ledger_account", T.StringType()),
    ("characteristic", T.StringType()),
    *[(name, MONEY) for name in _F101_MEASURES],
)

DM_F101_ROUND_F = TableSpec(
    "dm",
    "dm_f101_round_f",
    _F101_SCHEMA,
    max_lengths={"chapter": 1, "ledger_account": 5, "characteristic": 1},
    date_column="from_date",
)

# A structural copy of the period report, filled by importing an export of it.
DM_F101_ROUND_F_V2 = TableSpec(
    "dm",
    "dm_f101_round_f_v2",
    _F101_SCHEMA,
    max_lengths=DM_F101_ROUND_F.max_lengths,
    date_column="from_date",
)

ETL_LOG = TableSpec(
    "logs",
    "etl_log",
    T.StructType(
        [
            T.StructField("log_id", T.LongType(), True),
            T.StructField("process", T.StringType(), True),
            T.StructField("object_name", T.StringType(), True),
            T.StructField("event", T.StringType(), True),
            T.StructField("started_at", T.TimestampNTZType(), True),
            T.StructField("finished_at", T.TimestampNTZType(), True),
            T.StructField("rows_affected", T.LongType(), True),
            T.StructField("extra", T.StringType(), True),
            T.StructField("created_at", T.TimestampNTZType(), True),
        ]
    ),
    not_null=("log_id", "process", "event", "created_at"),
    primary_key=("log_id",),
)

F101_MEASURES = tuple(_F101_MEASURES)

SOURCE_TABLES = {
    spec.name: spec
    for spec in (
        FT_POSTING_F,
        FT_BALANCE_F,
        MD_ACCOUNT_D,
        MD_CURRENCY_D,
        MD_EXCHANGE_RATE_D,
        MD_LEDGER_ACCOUNT_S,
    )
}

ALL_TABLES = {
    spec.name: spec
    for spec in (
        *SOURCE_TABLES.values(),
        DM_ACCOUNT_TURNOVER_F,
        DM_ACCOUNT_BALANCE_F,
        DM_F101_ROUND_F,
        DM_F101_ROUND_F_V2,
        ETL_LOG,
    )
}
