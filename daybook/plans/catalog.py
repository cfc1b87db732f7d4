"""Named queries over a ledger's source folder.

Each function takes a SparkSession and the folder holding the source tables
and returns a DataFrame. They wire the operators to the reporting year's
business dates (see :mod:`daybook.plans.calendar`). Jobs that store marts
write into a fresh warehouse under the session's shared checkpoint folder
and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.money import unit_rate
from daybook.functions.sizing import broadcast_if_small, tasks_for
from daybook.operators.balances import (
    balance_chains,
    balance_inputs,
    balance_range,
    seed_balances,
    signed_movement,
    snapshot_rates,
)
from daybook.operators.causes import reconciliation_causes
from daybook.operators.histories import POSTING_BYTES_PER_TASK, account_spans, balance_ageing, balance_events, balances_on
from daybook.operators.legs import leg_totals, posting_legs
from daybook.operators.breaks import turnover_breaks
from daybook.operators.rates import rates_covering, rates_daily
from daybook.operators.summaries import POSTING_SUMMARY, daily_summaries, period_answers
from daybook.operators.turnover import daily_turnover, turnover_range
from daybook.operators.versions import account_days, accounts_valid_at, attach_account_version
from daybook.operators.activity import (
    account_activity_summary,
    account_components,
    approx_active_accounts,
    approx_amount_quantiles,
    approx_hot_accounts,
    audit_sample,
    dormant_accounts,
    posting_anomaly_scores,
    top_counterparty_pairs,
)
from daybook.operators.checks import check_interval_overlap, check_primary_key, conform, union_all
from daybook.operators.communities import account_communities, trading_pairs
from daybook.operators.flows import circular_flows, onward_transfers
from daybook.operators.forecast import turnover_forecast
from daybook.operators.influence import account_influence, money_flows
from daybook.operators.positions import (
    account_statement,
    average_daily_balance,
    balance_by_ledger,
    balance_intervals,
    balance_reconciliation,
    balance_restarts,
    balance_roll_check,
    lost_opening_balances,
    currency_position,
    null_balance_days,
    red_balances,
    revaluation_gap,
)
from daybook.operators.revaluation import exchange_results
from daybook.operators.twins import account_twins
from daybook.operators.quality import (
    account_ledger_orphans,
    accounts_on,
    characteristic_mismatch,
    currency_code_mismatch,
    duplicate_postings,
    inactive_account_postings,
    null_amount_postings,
    rate_gaps,
    self_postings,
    unbalanced_postings,
    unknown_account_postings,
)
from daybook.operators.reports import (
    export_report,
    f101_periods,
    import_report,
    ledger_correspondence,
    monthly_turnover,
    posting_imbalance_by_day,
    top_accounts_monthly,
    turnover_by_ledger,
    turnover_control_totals,
    turnover_rollup,
    verify_copy,
)
from daybook.plans.calendar import (
    BALANCE_STEP_DAY,
    MONTH_ENDS,
    REPORT_DAY,
    SEED_DATE,
    YEAR_END,
    YEAR_START,
    month_bounds,
)
from daybook.operators.audit import (
    audit_durations,
    audit_errors,
    audit_log_parse,
    audit_summary,
    audit_unpaired,
    logged_date,
    rerun_plan,
)
from daybook.plans.build import build_warehouse
from daybook.plans.corrections import correct_double_loads, repair_versions
from daybook.plans.ingest import ingest_sources
from daybook.plans.jobs import (
    BALANCE_PROCESS,
    TURNOVER_PROCESS,
    BackfillStopped,
    backfill,
    mart_row_counts,
    resume_backfill,
    run_days,
    store_balances,
    store_report,
    store_revaluation,
    store_seed,
    store_turnover,
)
from daybook.schemas import (
    DM_ACCOUNT_BALANCE_F,
    DM_ACCOUNT_REVALUATION_F,
    DM_ACCOUNT_TURNOVER_F,
    DM_F101_ROUND_F,
    DM_F101_ROUND_F_V2,
    ETL_LOG,
    FT_POSTING_F,
    HOME_CURRENCY_CODES,
    SOURCE_TABLES,
)
from daybook.sources.tables import SourceTables, scan_dates
from daybook.sources.warehouse import Warehouse, ensure_checkpoint_dir
from daybook.streaming.alerts import overdraft_alerts, stalled_runs, start_overdraft_alerts, start_stalled_runs
from daybook.streaming.ledger_stream import start_audit_monitor, start_quarantine_streams, start_turnover_stream

QUARTERS = [(first, last) for (first, _), (_, last) in zip(month_bounds()[::3], month_bounds()[2::3], strict=True)]
ODD_PERIOD = (YEAR_START.replace(month=2, day=10), YEAR_START.replace(month=5, day=20))
SCAN_START = YEAR_START.replace(month=3, day=1)
SCAN_END = YEAR_START.replace(month=3, day=31)


def _src(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


# ---------------------------------------------------------------- core marts


def year_seed(src: SourceTables) -> DataFrame:
    return seed_balances(src.snapshots, src.rates, SEED_DATE)


def year_turnover(src: SourceTables) -> DataFrame:
    return turnover_range(src.postings, src.accounts, src.rates, YEAR_START, YEAR_END)


def year_balance_chains(src: SourceTables) -> DataFrame:
    return balance_chains(src.accounts, year_seed(src), year_turnover(src), YEAR_START, YEAR_END)


def year_balances(src: SourceTables) -> DataFrame:
    return balance_range(src.accounts, year_seed(src), year_turnover(src), YEAR_START, YEAR_END)


def year_leg_totals(src: SourceTables) -> DataFrame:
    """Turnover of the year in account currency; the rouble columns stay NULL."""
    totals = leg_totals(posting_legs(scan_dates(src.postings, "oper_date", YEAR_START, YEAR_END)))
    none = F.lit(None).cast(T.DecimalType(23, 8))
    return totals.withColumns({"credit_amount_rub": none, "debet_amount_rub": none})


def month_end_balances(src: SourceTables) -> DataFrame:
    """Balances of the year's month ends, in account currency and roubles."""
    return balances_on(src.accounts, year_seed(src), year_turnover(src), YEAR_START, YEAR_END, MONTH_ENDS)


def seed_balances_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the opening balances of the seed date (audited) and return the stored rows."""
    warehouse = Warehouse.fresh(spark, "seed")
    store_seed(warehouse, _src(spark, source_dir), SEED_DATE)
    return warehouse.read(DM_ACCOUNT_BALANCE_F).where(F.col("on_date") == F.lit(SEED_DATE))


def daily_turnover_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the turnover of one business day (audited) and return the stored rows."""
    warehouse = Warehouse.fresh(spark, "day-turnover")
    store_turnover(warehouse, _src(spark, source_dir), REPORT_DAY, REPORT_DAY)
    return warehouse.read(DM_ACCOUNT_TURNOVER_F).where(F.col("on_date") == F.lit(REPORT_DAY))


def turnover_range_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover of every day of the reporting year in one plan."""
    return year_turnover(_src(spark, source_dir))


def _previous_from_snapshot(src: SourceTables, day: dt.date) -> DataFrame:
    return seed_balances(src.snapshots, src.rates, day - dt.timedelta(days=1))


def daily_balance_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """One stored balance step, starting from the source snapshot of the previous day.

    The previous day's snapshot is stored as that day's balances, the day's
    turnover is stored, then the balance step reads both marts and stores
    its result; all three writes are audited.
    """
    warehouse = Warehouse.fresh(spark, "day-balance")
    src = _src(spark, source_dir)
    store_seed(warehouse, src, BALANCE_STEP_DAY - dt.timedelta(days=1))
    store_turnover(warehouse, src, BALANCE_STEP_DAY, BALANCE_STEP_DAY)
    store_balances(warehouse, src, BALANCE_STEP_DAY, BALANCE_STEP_DAY)
    return warehouse.read(DM_ACCOUNT_BALANCE_F).where(F.col("on_date") == F.lit(BALANCE_STEP_DAY))


def balance_inputs_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inputs of one balance step: active accounts, previous balances, turnover."""
    src = _src(spark, source_dir)
    previous = _previous_from_snapshot(src, BALANCE_STEP_DAY)
    turnover = daily_turnover(src.postings, src.accounts, src.rates, BALANCE_STEP_DAY)
    return balance_inputs(src.accounts, previous, turnover, BALANCE_STEP_DAY)


def balance_range_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily balances of every active account for the whole year."""
    return year_balances(_src(spark, source_dir))


# ------------------------------------------------------- operator-level views


def account_days_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense frame of active account-days of the year (latest version wins)."""
    src = _src(spark, source_dir)
    return account_days(src.accounts, YEAR_START, YEAR_END)


def accounts_valid_at_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions in force on the report day."""
    return accounts_valid_at(_src(spark, source_dir).accounts, REPORT_DAY)


def posting_legs_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every posting as its credit leg and its debit leg."""
    return posting_legs(_src(spark, source_dir).postings)


def leg_totals_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit and debit totals per account and day, all dates."""
    return leg_totals(posting_legs(_src(spark, source_dir).postings))


def account_rates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rouble rate of each account active on the report day (1 when none)."""
    src = _src(spark, source_dir)
    active = account_days(src.accounts, REPORT_DAY, REPORT_DAY, fields=("currency_rk",))
    day_rates = broadcast_if_small(rates_covering(src.rates, REPORT_DAY, REPORT_DAY))
    joined = active.join(day_rates, ["on_date", "currency_rk"], "left")
    return joined.select(
        "account_rk",
        "currency_rk",
        F.coalesce(F.col("reduced_cource"), unit_rate()).alias("rate"),
        F.col("reduced_cource").isNotNull().alias("has_rate"),
    )


def snapshot_rates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every snapshot row converted at the rate of its own date and currency."""
    src = _src(spark, source_dir)
    return snapshot_rates(src.snapshots, src.rates)


def signed_movement_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net daily change of each account with turnover, by its type that day."""
    src = _src(spark, source_dir)
    typed = attach_account_version(year_turnover(src), src.accounts, fields=("char_type",))
    return signed_movement(typed)


def rates_daily_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """One rate per currency and day of the year, no defaults."""
    return rates_daily(_src(spark, source_dir).rates, YEAR_START, YEAR_END)


def rate_moves_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-over-day rate changes per currency, in percent."""
    daily = rates_daily(_src(spark, source_dir).rates, YEAR_START, YEAR_END)
    w = Window.partitionBy("currency_rk").orderBy("on_date")
    moves = daily.select(
        "on_date",
        "currency_rk",
        F.lag("reduced_cource").over(w).alias("prev_rate"),
        F.lag("on_date").over(w).alias("_prev_day"),
        F.col("reduced_cource").alias("rate"),
    )
    return moves.where(
        F.col("prev_rate").isNotNull()
        & F.col("rate").isNotNull()
        & (F.col("prev_rate") != F.col("rate"))
        & (F.col("_prev_day") == F.date_sub("on_date", 1))
    ).select(
        "on_date",
        "currency_rk",
        "prev_rate",
        "rate",
        ((F.col("rate") - F.col("prev_rate")) / F.col("prev_rate") * 100).cast("double").alias("change_pct"),
    )


def scan_dates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit side of the postings of March, read with the declared schema."""
    return scan_dates(
        _src(spark, source_dir).postings,
        "oper_date",
        SCAN_START,
        SCAN_END,
        ["oper_date", "debet_account_rk", "debet_amount"],
    )


# ------------------------------------------------------------- stored marts


def backfill_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store seed, turnover and balances for the year; rows per process and date."""
    warehouse = Warehouse.fresh(spark, "backfill")
    return backfill(warehouse, _src(spark, source_dir), YEAR_START, YEAR_END, SEED_DATE)


def backfill_restart_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """A month-by-month backfill stopped while writing July, then restarted."""
    warehouse = Warehouse.fresh(spark, "restart")
    src = _src(spark, source_dir)
    stop_at = YEAR_START.replace(month=7)

    def stop_in_july(process: str, lo, hi) -> None:
        if process == BALANCE_PROCESS and lo >= stop_at:
            raise BackfillStopped(f"build stopped while writing {lo.isoformat()}")

    try:
        backfill(warehouse, src, YEAR_START, YEAR_END, SEED_DATE, chunk_months=1, before_write=stop_in_july)
    except BackfillStopped:
        pass
    return resume_backfill(warehouse, src, YEAR_START, YEAR_END, SEED_DATE, chunk_months=1)


def january_run_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed, then each day of January: turnover, then balance, committed day by day."""
    warehouse = Warehouse.fresh(spark, "january")
    jan_end = YEAR_START.replace(day=31)
    return run_days(warehouse, _src(spark, source_dir), YEAR_START, jan_end, SEED_DATE)


def rerun_date_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rerun one built date for both marts and compare the stored rows before and after."""
    warehouse = Warehouse.fresh(spark, "rerun")
    ensure_checkpoint_dir(spark)
    src = _src(spark, source_dir)
    backfill(warehouse, src, YEAR_START, YEAR_END, SEED_DATE)
    marts = [("turnover", DM_ACCOUNT_TURNOVER_F), ("balance", DM_ACCOUNT_BALANCE_F)]
    day = F.col("on_date") == F.lit(REPORT_DAY)
    before = {name: warehouse.read(spec).where(day).checkpoint() for name, spec in marts}
    store_turnover(warehouse, src, REPORT_DAY, REPORT_DAY)
    store_balances(warehouse, src, REPORT_DAY, REPORT_DAY)
    rows = []
    for name, spec in marts:
        after = warehouse.read(spec).where(day)
        same = before[name].exceptAll(after).isEmpty() and after.exceptAll(before[name]).isEmpty()
        rows.append((name, REPORT_DAY, before[name].count(), after.count(), same))
    return spark.createDataFrame(
        rows, "mart string, on_date date, rows_before bigint, rows_after bigint, unchanged boolean"
    )


def mart_row_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per date in both marts from the seed date to the year end, zeros included."""
    warehouse = Warehouse.fresh(spark, "counts")
    backfill(warehouse, _src(spark, source_dir), YEAR_START, YEAR_END, SEED_DATE)
    return mart_row_counts(warehouse, SEED_DATE, YEAR_END)


def replace_dates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace March of a stored turnover mart with rows for its first half only."""
    warehouse = Warehouse.fresh(spark, "replace")
    turnover = year_turnover(_src(spark, source_dir))
    warehouse.replace_dates(turnover, DM_ACCOUNT_TURNOVER_F, YEAR_START, YEAR_END)
    first_half = turnover.where(F.col("on_date").between(F.lit(SCAN_START), F.lit(SCAN_START.replace(day=15))))
    warehouse.replace_dates(first_half, DM_ACCOUNT_TURNOVER_F, SCAN_START, SCAN_END)
    return warehouse.read(DM_ACCOUNT_TURNOVER_F)


def audited_write_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store three days of turnover and return the audit rows the write appended."""
    warehouse = Warehouse.fresh(spark, "audited")
    lo, hi = REPORT_DAY - dt.timedelta(days=2), REPORT_DAY
    store_turnover(warehouse, _src(spark, source_dir), lo, hi)
    log = warehouse.read(ETL_LOG)
    parsed = audit_log_parse(log).select("log_id", "on_date", "parent_log_id")
    starts = log.where(F.col("event") == "START").select(
        F.col("log_id").alias("_start_id"), F.col("started_at").alias("_start_at"), logged_date(F.col("extra")).alias("_d")
    )
    rows = log.join(parsed, "log_id").join(
        starts, (F.col("_d") == F.col("on_date")) & (F.col("_start_at") == F.col("started_at")), "left"
    )
    parent_ok = F.when(F.col("event") == "END", F.coalesce(F.col("parent_log_id") == F.col("_start_id"), F.lit(False)))
    return rows.select("process", "object_name", "event", "on_date", "rows_affected", parent_ok.alias("parent_ok"))


def double_load_correction_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take double-loaded postings out of the year's stored marts; changes of balances per account and day."""
    warehouse = Warehouse.fresh(spark, "double-loads")
    src = _src(spark, source_dir)
    backfill(warehouse, src, YEAR_START, YEAR_END, SEED_DATE)
    return correct_double_loads(warehouse, src, YEAR_START, YEAR_END)


def repair_versions_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the versioned dimensions without overlaps; the days each version keeps."""
    return repair_versions(Warehouse.fresh(spark, "repaired"), _src(spark, source_dir))


def warehouse_build_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the whole warehouse of the year in one run; rows and control total per table."""
    warehouse = Warehouse.fresh(spark, "build")
    return build_warehouse(warehouse, _src(spark, source_dir), SEED_DATE, month_bounds(YEAR_START.year))


# ------------------------------------------------------------------ run log


def audit_summary_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """START, END and ERROR counts and rows written per process."""
    return audit_summary(_src(spark, source_dir).etl_log)


def audit_log_parse_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed fields parsed from the free-text extra column of the run log."""
    return audit_log_parse(_src(spark, source_dir).etl_log)


def audit_unpaired_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs that started but never ended or failed."""
    return audit_unpaired(_src(spark, source_dir).etl_log)


def audit_durations_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run-time statistics per process."""
    return audit_durations(_src(spark, source_dir).etl_log)


def audit_errors_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed runs per process and error message."""
    return audit_errors(_src(spark, source_dir).etl_log)


def rerun_plan_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates each mart procedure still has to run according to the run log."""
    return rerun_plan(_src(spark, source_dir).etl_log, [TURNOVER_PROCESS, BALANCE_PROCESS], YEAR_START, YEAR_END)


# ------------------------------------------------------------ data quality


def duplicate_postings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings loaded more than once and their number of copies."""
    return duplicate_postings(_src(spark, source_dir).postings)


def self_postings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings that debit and credit the same account."""
    return self_postings(_src(spark, source_dir).postings)


def null_amount_postings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings with a missing date or amount."""
    return null_amount_postings(_src(spark, source_dir).postings)


def unknown_account_postings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts in postings that the account dimension does not know."""
    src = _src(spark, source_dir)
    return unknown_account_postings(src.postings, src.accounts)


def inactive_account_postings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legs of the year on known accounts that are not active that day."""
    src = _src(spark, source_dir)
    return inactive_account_postings(src.postings, src.accounts, YEAR_START, YEAR_END)


def unbalanced_postings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Same-currency postings of the year whose two amounts differ."""
    src = _src(spark, source_dir)
    return unbalanced_postings(src.postings, src.accounts, YEAR_START, YEAR_END)


def account_ledger_orphans_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions of the year whose ledger prefix is not in the chart of accounts."""
    src = _src(spark, source_dir)
    return account_ledger_orphans(src.accounts, src.ledger, YEAR_START, YEAR_END)


def characteristic_mismatch_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions whose type disagrees with their ledger account's characteristic."""
    src = _src(spark, source_dir)
    return characteristic_mismatch(src.accounts, src.ledger, YEAR_START, YEAR_END)


def currency_code_mismatch_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions whose currency code disagrees with the currency dimension."""
    src = _src(spark, source_dir)
    return currency_code_mismatch(src.accounts, src.currencies)


def rate_gaps_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-currency account-days of the year converted at the default rate."""
    src = _src(spark, source_dir)
    days = account_days(src.accounts, YEAR_START, YEAR_END, fields=("currency_rk", "currency_code"))
    usable = rates_covering(src.rates.where("reduced_cource is not null"), YEAR_START, YEAR_END)
    return rate_gaps(days, rates_covering(src.rates, YEAR_START, YEAR_END), usable, HOME_CURRENCY_CODES)


# ---------------------------------------------------------------- activity


def account_activity_summary_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: legs, active days, first and last leg of the year, versions."""
    src = _src(spark, source_dir)
    return account_activity_summary(src.postings, src.accounts, YEAR_START, YEAR_END)


def dormant_accounts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts open at year end without a posting in the last ninety days."""
    src = _src(spark, source_dir)
    return dormant_accounts(src.postings, accounts_on(src.accounts, YEAR_END), YEAR_END, 90)


def top_counterparty_pairs_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred most frequent debit-credit account pairs of the year."""
    return top_counterparty_pairs(_src(spark, source_dir).postings, YEAR_START, YEAR_END, 100)


def approx_active_accounts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct accounts with turnover per day of the year."""
    return approx_active_accounts(_src(spark, source_dir).postings, YEAR_START, YEAR_END)


def approx_amount_quantiles_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of debit amounts per month."""
    return approx_amount_quantiles(_src(spark, source_dir).postings, YEAR_START, YEAR_END)


def period_sketches_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active accounts and amount quantiles of several periods from stored daily summaries."""
    warehouse = Warehouse.fresh(spark, "summaries")
    summaries = daily_summaries(_src(spark, source_dir).postings, YEAR_START, YEAR_END)
    warehouse.replace_dates(summaries, POSTING_SUMMARY, YEAR_START, YEAR_END)
    return period_answers(warehouse.read(POSTING_SUMMARY), [*QUARTERS, (YEAR_START, YEAR_END), ODD_PERIOD])


def turnover_breaks_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day on which each account's turnover changes level for good."""
    src = _src(spark, source_dir)
    return turnover_breaks(account_days(src.accounts, YEAR_START, YEAR_END), year_turnover(src))


def approx_hot_accounts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts carrying at least one percent of the year's legs."""
    return approx_hot_accounts(_src(spark, source_dir).postings, YEAR_START, YEAR_END)


def audit_sample_postings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible uniform sample of 100 postings per month for manual audit."""
    return audit_sample(_src(spark, source_dir).postings, YEAR_START, YEAR_END, 100, seed=20180101)


def account_components_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of the year's posting graph."""
    ensure_checkpoint_dir(spark)
    return account_components(_src(spark, source_dir).postings, YEAR_START, YEAR_END)


def circular_flows_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of accounts in which money can return to where it came from."""
    ensure_checkpoint_dir(spark)
    return circular_flows(_src(spark, source_dir).postings, YEAR_START, YEAR_END)


def onward_transfers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sums that are passed on from account to account within three days at nearly the same amount."""
    ensure_checkpoint_dir(spark)
    return onward_transfers(_src(spark, source_dir).postings, YEAR_START, YEAR_END)


def account_communities_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of accounts that mostly trade among themselves."""
    ensure_checkpoint_dir(spark)
    return account_communities(trading_pairs(_src(spark, source_dir).postings, YEAR_START, YEAR_END))


def account_influence_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of the year's money flow ends up passing through each account."""
    ensure_checkpoint_dir(spark)
    src = _src(spark, source_dir)
    year = scan_dates(src.postings, "oper_date", YEAR_START, YEAR_END)
    either = year.select(F.explode(F.array("debet_account_rk", "credit_account_rk")).alias("account_rk")).where("account_rk is not null")
    return account_influence(either, money_flows(src.postings, src.accounts, src.rates, YEAR_START, YEAR_END))


def account_twins_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of accounts whose daily turnover of the year moves together."""
    ensure_checkpoint_dir(spark)
    return account_twins(year_turnover(_src(spark, source_dir)), YEAR_START, YEAR_END)


def posting_anomaly_scores_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How unusual each posting of the year is for its two accounts."""
    ensure_checkpoint_dir(spark)
    src = _src(spark, source_dir)
    return posting_anomaly_scores(src.postings, src.accounts, YEAR_START, YEAR_END)


def turnover_forecast_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily rouble turnover per currency forecast for the month after the year."""
    ensure_checkpoint_dir(spark)
    src = _src(spark, source_dir)
    typed = attach_account_version(year_turnover(src), src.accounts, fields=("currency_rk",))
    return turnover_forecast(typed, YEAR_END, horizon_days=31, history_days=365)


# ------------------------------------------------------------- balance views


def revaluation_run_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the year's balances at each day's rate and return the exchange gain per day and currency."""
    warehouse = Warehouse.fresh(spark, "revaluation")
    src = _src(spark, source_dir)
    store_seed(warehouse, src, SEED_DATE)
    store_turnover(warehouse, src, YEAR_START, YEAR_END)
    store_revaluation(warehouse, src, YEAR_START, YEAR_END, SEED_DATE)
    return exchange_results(warehouse.read(DM_ACCOUNT_REVALUATION_F))


def balance_restarts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account-days whose balance restarts from zero, with the reason."""
    return balance_restarts(year_balance_chains(_src(spark, source_dir)))


def null_balance_days_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with NULL balances because of an unknown type."""
    return null_balance_days(year_balances(_src(spark, source_dir)))


def red_balances_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end balances below zero."""
    return red_balances(month_end_balances(_src(spark, source_dir)), MONTH_ENDS)


def balance_intervals_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily balance mart compacted into constant-balance intervals."""
    return balance_intervals(year_balances(_src(spark, source_dir)))


def account_statement_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening balance, turnover and closing balance per account and day."""
    return account_statement(year_balance_chains(_src(spark, source_dir)))


def balance_reconciliation_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Computed month-end balances against the source snapshots."""
    src = _src(spark, source_dir)
    return balance_reconciliation(month_end_balances(src), src.snapshots, MONTH_ENDS)


def balance_ageing_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long the money in each account has been there at the month ends."""
    src = _src(spark, source_dir)
    spans = account_spans(src.accounts, YEAR_START, YEAR_END)
    tasks = tasks_for(src.postings, POSTING_BYTES_PER_TASK)
    return balance_ageing(balance_events(spans, year_seed(src), year_leg_totals(src), MONTH_ENDS, tasks), SEED_DATE)


def reconciliation_causes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings whose omission or double booking in the source explains a month-end difference."""
    ensure_checkpoint_dir(spark)
    src = _src(spark, source_dir)
    computed = balances_on(src.accounts, year_seed(src), year_leg_totals(src), YEAR_START, YEAR_END, MONTH_ENDS)
    reconciliation = balance_reconciliation(computed, src.snapshots, MONTH_ENDS).where("status = 'differs'").checkpoint()
    spans = account_spans(src.accounts, YEAR_START, YEAR_END)
    return reconciliation_causes(reconciliation, src.postings, spans, YEAR_START, YEAR_END)


def revaluation_gap_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-end rouble balances at the current rate against the stored ones."""
    src = _src(spark, source_dir)
    return revaluation_gap(month_end_balances(src), rates_covering(src.rates, YEAR_END, YEAR_END), YEAR_END)


def currency_position_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily balances per currency and account type."""
    return currency_position(year_balance_chains(_src(spark, source_dir)))


def average_daily_balance_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average daily balance per account and month."""
    return average_daily_balance(year_balances(_src(spark, source_dir)))


def balance_roll_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrity check of the stored balance mart against the stored turnover mart."""
    warehouse = Warehouse.fresh(spark, "roll-check")
    src = _src(spark, source_dir)
    backfill(warehouse, src, YEAR_START, YEAR_END, SEED_DATE)
    second = YEAR_START + dt.timedelta(days=1)
    return balance_roll_check(
        warehouse.read(DM_ACCOUNT_BALANCE_F),
        warehouse.read(DM_ACCOUNT_TURNOVER_F),
        account_spans(src.accounts, second, YEAR_END),
        second,
        YEAR_END,
    )


def lost_opening_balances_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening balances of the seed date that never enter the balance chain."""
    src = _src(spark, source_dir)
    return lost_opening_balances(year_seed(src), src.accounts, YEAR_START)


def balance_by_ledger_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end rouble balances per ledger account and type."""
    return balance_by_ledger(month_end_balances(_src(spark, source_dir)), MONTH_ENDS)


# --------------------------------------------------------- turnover reports


def year_typed_turnover(src: SourceTables) -> DataFrame:
    return attach_account_version(year_turnover(src), src.accounts, fields=("account_number",))


def monthly_turnover_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly turnover per account."""
    return monthly_turnover(year_turnover(_src(spark, source_dir)))


def turnover_by_ledger_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily rouble turnover per ledger account."""
    return turnover_by_ledger(year_typed_turnover(_src(spark, source_dir)))


def turnover_rollup_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rouble turnover by chapter and ledger account with subtotals."""
    src = _src(spark, source_dir)
    return turnover_rollup(year_typed_turnover(src), src.ledger)


def top_accounts_monthly_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten accounts with the largest gross rouble turnover per month."""
    return top_accounts_monthly(year_turnover(_src(spark, source_dir)), 10)


def posting_imbalance_by_day_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily rouble debit against credit totals."""
    return posting_imbalance_by_day(year_turnover(_src(spark, source_dir)))


def turnover_control_totals_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting sums against turnover mart sums per day."""
    src = _src(spark, source_dir)
    return turnover_control_totals(src.postings, year_turnover(src), YEAR_START, YEAR_END)


def ledger_correspondence_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly matrix of debited against credited ledger accounts."""
    src = _src(spark, source_dir)
    return ledger_correspondence(src.postings, src.accounts, src.rates, YEAR_START, YEAR_END)


# ------------------------------------------------------------ period report


def _report_inputs(src: SourceTables, end: dt.date) -> tuple[DataFrame, DataFrame]:
    """Seed plus month-end balances, and turnover, from the year's start to ``end`` for the period report.

    The report reads the turnover twice (directly and through the balances),
    so the turnover and the seed are checkpointed once: the postings are
    scanned a single time instead of once per consumer.
    """
    ensure_checkpoint_dir(src.spark)
    seed = year_seed(src).checkpoint()
    turnover = turnover_range(src.postings, src.accounts, src.rates, YEAR_START, end).checkpoint()
    days = [day for day in MONTH_ENDS if day <= end]
    balances = balances_on(src.accounts, seed, turnover, YEAR_START, end, days).select(*seed.columns)
    return seed.unionByName(balances), turnover


def f101_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Period report by ledger account for January, stored in its report table."""
    src = _src(spark, source_dir)
    jan = (YEAR_START, YEAR_START.replace(day=31))
    balances, turnover = _report_inputs(src, jan[1])
    report = f101_periods(balances, turnover, src.accounts, src.ledger, [jan], HOME_CURRENCY_CODES)
    warehouse = Warehouse.fresh(spark, "f101")
    return store_report(warehouse, report, DM_F101_ROUND_F, *jan)


def f101_monthly_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Period report for every month of the year in one job."""
    src = _src(spark, source_dir)
    balances, turnover = _report_inputs(src, YEAR_END)
    return f101_periods(balances, turnover, src.accounts, src.ledger, month_bounds(YEAR_START.year), HOME_CURRENCY_CODES)


def verify_copy_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the January report to text, import it into the copy table and compare."""
    original = f101_report_query(spark, source_dir)
    warehouse = Warehouse.fresh(spark, "f101-copy")
    export_path = warehouse.extra_path("export", "dm_f101_round_f")
    export_report(original, export_path)
    imported = import_report(spark, export_path, DM_F101_ROUND_F_V2.schema)
    lo = YEAR_START
    copy = store_report(warehouse, imported, DM_F101_ROUND_F_V2, lo, lo.replace(day=31))
    return verify_copy(original, copy)


# ------------------------------------------------------------ table checks


def conform_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared-schema violations of the six source tables."""
    src = _src(spark, source_dir)
    return union_all([conform(spark.read.parquet(src.path(name)), spec) for name, spec in SOURCE_TABLES.items()])


def check_primary_key_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated primary keys in the source tables and the run log."""
    src = _src(spark, source_dir)
    tables = [spec for spec in SOURCE_TABLES.values() if spec.primary_key] + [ETL_LOG]
    return union_all([check_primary_key(src.read(spec.name), spec.name, spec.primary_key) for spec in tables])


def check_interval_overlap_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping versions in the four versioned dimensions."""
    src = _src(spark, source_dir)
    return union_all(
        [
            check_interval_overlap(src.accounts, "md_account_d", "account_rk", "data_actual_date", "data_actual_end_date"),
            check_interval_overlap(src.currencies, "md_currency_d", "currency_rk", "data_actual_date", "data_actual_end_date"),
            check_interval_overlap(src.rates, "md_exchange_rate_d", "currency_rk", "data_actual_date", "data_actual_end_date"),
            check_interval_overlap(src.ledger, "md_ledger_account_s", "ledger_account", "start_date", "end_date"),
        ]
    )


# ---------------------------------------------------------------- streaming


def streaming_turnover_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover mart maintained from the postings read as a stream."""
    warehouse = Warehouse.fresh(spark, "stream-turnover")
    src = _src(spark, source_dir)
    query = start_turnover_stream(warehouse, src, YEAR_START, YEAR_END, warehouse.extra_path("_streams", "turnover"))
    query.awaitTermination()
    return warehouse.read(DM_ACCOUNT_TURNOVER_F).where(F.col("on_date").between(F.lit(YEAR_START), F.lit(YEAR_END)))


def streaming_balance_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance mart kept current as postings stream in, late ones included."""
    warehouse = Warehouse.fresh(spark, "stream-balance")
    src = _src(spark, source_dir)
    query = start_turnover_stream(
        warehouse,
        src,
        YEAR_START,
        YEAR_END,
        warehouse.extra_path("_streams", "turnover"),
        with_balances=True,
        seed_date=SEED_DATE,
    )
    query.awaitTermination()
    return warehouse.read(DM_ACCOUNT_BALANCE_F).where(F.col("on_date").between(F.lit(YEAR_START), F.lit(YEAR_END)))


def streaming_posting_quarantine_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed postings that cannot be booked, with the reason."""
    warehouse = Warehouse.fresh(spark, "stream-quarantine")
    clean = warehouse.extra_path("ds", "ft_posting_f_clean")
    quarantine = warehouse.extra_path("ds", "ft_posting_f_quarantine")
    queries = start_quarantine_streams(
        _src(spark, source_dir), YEAR_START, YEAR_END, clean, quarantine, warehouse.extra_path("_streams", "quarantine")
    )
    for q in queries:
        q.awaitTermination()
    schema = T.StructType([*FT_POSTING_F.schema.fields, T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(quarantine)


def streaming_audit_monitor_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly run starts, ends and errors per process from the run log read as a stream."""
    warehouse = Warehouse.fresh(spark, "stream-audit")
    table = warehouse.extra_path("logs", "etl_log_hourly")
    query = start_audit_monitor(_src(spark, source_dir), table, warehouse.extra_path("_streams", "audit"))
    query.awaitTermination()
    return spark.read.parquet(table)


def streaming_stalled_runs_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs without an end four hours after their start, from the run log read as a stream."""
    warehouse = Warehouse.fresh(spark, "stream-stalled")
    alerts = warehouse.extra_path("alerts", "stalled_runs")
    start_stalled_runs(_src(spark, source_dir), alerts, warehouse.extra_path("_streams", "stalled")).awaitTermination()
    return stalled_runs(spark, alerts)


def streaming_overdrafts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that stay below zero for five days or more, kept current as postings stream in."""
    warehouse = Warehouse.fresh(spark, "stream-overdrafts")
    alerts, progress = warehouse.extra_path("alerts", "overdrafts"), warehouse.extra_path("_streams", "overdrafts")
    start_overdraft_alerts(warehouse, _src(spark, source_dir), YEAR_START, YEAR_END, SEED_DATE, alerts, progress).awaitTermination()
    return overdraft_alerts(spark, alerts)


def ingest_ds_tables_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six source tables with validation into a fresh warehouse."""
    warehouse = Warehouse.fresh(spark, "ingest")
    return ingest_sources(warehouse, _src(spark, source_dir))
