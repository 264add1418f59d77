"""Loan status transitions after the loan book date, derived from status updates."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    zip_with,
)

from bankgauge.functions import scales
from bankgauge.functions.numeric import sum_columns, percent
from bankgauge.functions.periods import month_number, week_start
from bankgauge.functions.scales import LOAN_STATUSES
from bankgauge.functions.windows import cumulative_frame
from bankgauge.operators.credit import MILLION, filter_loans_with_bank
from bankgauge.operators.joins import salted_join
from bankgauge.operators.versions import latest_version

# Maps each update ordering column to the loan column that stores its last applied value.
APPLIED_UPDATE_COLUMNS = {
    "effective_date": "status_date",
    "received_at": "status_received_at",
    "update_id": "update_id",
}
UPDATE_ORDER = tuple(APPLIED_UPDATE_COLUMNS)

BOOK_DATE = dt.date(2024, 12, 31)
OBSERVED_MONTHS = 12
PROJECTED_MONTHS = 12

# Sketches are exact up to 2^14 distinct loans and have a standard error of 0.8% above that.
SKETCH_SIZE_BITS = 14


def filter_status_updates(updates: DataFrame, statuses: tuple[str, ...]) -> DataFrame:
    """Return updates that have a loan ID, an effective date and a status in ``statuses``."""
    return updates.filter(
        col("loan_id").isNotNull()
        & col("effective_date").isNotNull()
        & col("new_status").isin(*statuses)
    )


def init_update_columns(loans: DataFrame) -> DataFrame:
    """Add null ``APPLIED_UPDATE_COLUMNS`` to cleaned loans for ``apply_status_updates``."""
    dtypes = {
        "status_date": "date",
        "status_received_at": "timestamp",
        "update_id": "long",
    }
    return loans.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in dtypes.items()}
    )


def apply_status_updates(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each loan's latest update if newer than the last applied; return only updated loans."""
    latest_updates = latest_version(
        filter_status_updates(updates, LOAN_STATUSES), ["loan_id"], UPDATE_ORDER
    ).select("loan_id", "new_status", struct(*UPDATE_ORDER).alias("notice"))
    last_applied = struct(
        *[col(column).alias(field) for field, column in APPLIED_UPDATE_COLUMNS.items()]
    )
    stale_loans = loans.join(latest_updates, "loan_id").filter(
        col("update_id").isNull() | (col("notice") > last_applied)
    )
    return stale_loans.withColumns(
        {
            "loan_status": col("new_status"),
            "is_npa": scales.npa_flag(col("new_status")),
            **{
                column: col("notice")[field]
                for field, column in APPLIED_UPDATE_COLUMNS.items()
            },
        }
    ).select(*loans.columns)


def get_rejected_updates(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct updates that can't be applied to ``loans``, each with a ``reason``."""
    known_loans = loans.select("loan_id", lit(True).alias("is_known"))
    joined = salted_join(
        updates.distinct(), known_loans, ["loan_id"], spread_by="update_id", how="left"
    )
    reason = (
        when(col("loan_id").isNull(), "missing_loan_id")
        .when(col("effective_date").isNull(), "missing_effective_date")
        .when(
            ~col("new_status").isin(*LOAN_STATUSES).eqNullSafe(True), "unknown_status"
        )
        .when(col("is_known").isNull(), "unknown_loan")
    )
    return joined.select(*updates.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def build_status_timelines(
    loans: DataFrame,
    updates: DataFrame,
    book_date: dt.date = BOOK_DATE,
    months: int = OBSERVED_MONTHS,
) -> DataFrame:
    """Return loans that have a bank and a known status, with a ``timeline`` from ``book_date``.

    The timeline is an array of structs. ``status`` is an index into ``LOAN_STATUSES``, and
    ``month`` is the first month end with that status, as an offset from the month of
    ``book_date``. Most loans have a single entry.
    """
    month_offset = month_number(col("effective_date")) - month_number(lit(book_date))
    valid_updates = filter_status_updates(updates, LOAN_STATUSES).withColumn(
        "month", greatest(month_offset, lit(0))
    )
    latest_updates = latest_version(
        valid_updates.filter(month_offset <= months), ["loan_id", "month"], UPDATE_ORDER
    )
    change = struct("month", _status_index("new_status").alias("status"))
    # Deduplication leaves at most one change per loan and month, so the arrays stay small.
    changes = latest_updates.groupBy("loan_id").agg(
        sort_array(collect_list(change)).alias("changes")
    )

    initial_timeline = array(
        struct(lit(0).alias("month"), _status_index("loan_status").alias("status"))
    )
    timeline = coalesce(concat(initial_timeline, "changes"), initial_timeline)
    return (
        filter_loans_with_bank(loans)
        .filter(col("loan_status").isin(*LOAN_STATUSES))
        .join(changes, "loan_id", "left")
        .select(*loans.columns, timeline.alias("timeline"))
    )


def compute_status_transitions(
    loans: DataFrame,
    updates: DataFrame,
    book_date: dt.date = BOOK_DATE,
    months: int = OBSERVED_MONTHS,
) -> DataFrame:
    """Count each bank's month-end status transitions after ``book_date``."""
    return count_transitions(
        build_status_timelines(loans, updates, book_date, months), "bank", months
    )


def count_transitions(
    timelines: DataFrame, key: str, months: int = OBSERVED_MONTHS
) -> DataFrame:
    """Count transitions per ``key`` in ``build_status_timelines`` output without exploding months.

    Self-transitions are included. Rows with a null ``to_status`` count the loans in ``from_status``
    at the last month end.
    """
    next_entry = get("timeline", col("index") + 1)
    last_month = coalesce(next_entry["month"] - 1, lit(months))
    intervals = timelines.select(
        "*", posexplode("timeline").alias("index", "spell")
    ).select(
        key,
        col("spell.status").alias("from_status"),
        next_entry["status"].alias("next_status"),
        (last_month - col("spell.month")).alias("stays"),
    )
    self_transition = struct(
        col("from_status").alias("to_status"), col("stays").alias("moves")
    )
    exit_transition = struct(
        col("next_status").alias("to_status"), lit(1).alias("moves")
    )
    return (
        # Drop statuses superseded by the book date, as they never applied at a month end.
        intervals.filter(col("stays") >= 0)
        .select(key, "from_status", inline(array(self_transition, exit_transition)))
        .filter(col("moves") > 0)
        .groupBy(key, "from_status", "to_status")
        .agg(F.sum("moves").alias("move_count"))
    )


def compute_roll_rates(transitions: DataFrame) -> DataFrame:
    """Compute roll rates per bank and status pair from ``compute_status_transitions`` output."""
    status_names = lit(list(LOAN_STATUSES))
    return with_roll_rate(transitions.filter(col("to_status").isNotNull())).select(
        "bank",
        status_names[col("from_status")].alias("from_status"),
        status_names[col("to_status")].alias("to_status"),
        "move_count",
        "roll_rate",
    )


def project_statuses(
    transitions: DataFrame, months: int = PROJECTED_MONTHS
) -> DataFrame:
    """Project each bank's closing status counts with a Markov chain built from its roll rates.

    A status with no observed outgoing transitions is treated as absorbing. The 5 x 5 transition
    matrix is stored in one row per bank, so all months are computed in a single pass.
    """
    statuses = range(len(LOAN_STATUSES))
    from_status = col("from_status")
    to_status = col("to_status")
    roll_rate = col("roll_rate")
    rates = array(
        *[F.sum(when(to_status == i, roll_rate).otherwise(0.0)) for i in statuses]
    )
    identity_row = array(*[(from_status == i).cast("double") for i in statuses])
    matrix_rows = (
        with_roll_rate(transitions.repartition("bank"))
        .groupBy("bank", "from_status")
        .agg(
            when(F.count(to_status) > 0, rates).otherwise(identity_row).alias("rates"),
            F.sum(when(to_status.isNull(), col("move_count")).otherwise(0)).alias(
                "closing"
            ),
        )
    )
    closing_counts = [
        F.sum(when(from_status == i, col("closing")).otherwise(0.0)) for i in statuses
    ]
    chains = matrix_rows.groupBy("bank").agg(
        sort_array(collect_list(struct("from_status", "rates"))).alias("matrix"),
        array(*closing_counts).alias("closing"),
        F.sum("closing").alias("loans"),
    )

    def project_next_month(expected: Column) -> Column:
        def add_weighted_row(acc: Column, row: Column) -> Column:
            source_count = expected[row["from_status"]]
            return zip_with(
                acc, row["rates"], lambda count, rate: count + source_count * rate
            )

        return aggregate(
            "matrix", array_repeat(lit(0.0), len(statuses)), add_weighted_row
        )

    monthly_counts = aggregate(
        sequence(lit(1), lit(months)),
        array("closing"),
        lambda acc, _: concat(acc, array(project_next_month(element_at(acc, -1)))),
    )
    projected = chains.select(
        "bank", "loans", posexplode(monthly_counts).alias("months_ahead", "expected")
    )

    def sum_expected(*status_names: str) -> Column:
        return sum_columns(
            col("expected")[LOAN_STATUSES.index(name)] for name in status_names
        )

    return projected.filter(col("months_ahead") > 0).select(
        "bank",
        "months_ahead",
        sum_expected(scales.CURRENT).alias("expected_current"),
        sum_expected(*scales.OVERDUE_STATUSES).alias("expected_overdue"),
        sum_expected(*scales.NPA_STATUSES).alias("expected_npa"),
        percent(sum_expected(*scales.NPA_STATUSES), col("loans")).alias("npa_rate_pct"),
    )


def delinquent_loan_counts(updates: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of reported loans per delinquency status.

    Theta sketches can be merged across months, so the cumulative count needs no second pass. Their
    estimates are also independent of input order.
    """
    delinquent_updates = filter_status_updates(
        updates, (*scales.OVERDUE_STATUSES, *scales.NPA_STATUSES)
    )
    monthly = delinquent_updates.groupBy(
        "new_status", trunc("effective_date", "month").alias("month_start")
    )
    sketches = monthly.agg(theta_sketch_agg("loan_id", SKETCH_SIZE_BITS).alias("loans"))
    cumulative_window = cumulative_frame(
        Window.partitionBy("new_status").orderBy("month_start")
    )
    cumulative_sketch = theta_union_agg("loans", SKETCH_SIZE_BITS).over(
        cumulative_window
    )
    return sketches.select(
        "new_status",
        "month_start",
        theta_sketch_estimate("loans").alias("month_loans"),
        theta_sketch_estimate(cumulative_sketch).alias("loans_to_date"),
    )


def lenders(loans: DataFrame) -> DataFrame:
    """Return the lookup of bank and amount by loan ID used by ``get_npa_updates``."""
    return filter_loans_with_bank(loans).select("loan_id", "bank", "amount")


def get_npa_updates(updates: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the distinct updates that mark a loan non-performing, with week, bank and amount."""
    npa_updates = filter_status_updates(updates, scales.NPA_STATUSES).select(
        "update_id", "loan_id", week_start(col("effective_date")).alias("week_start")
    )
    return salted_join(
        npa_updates.distinct(), lenders(loans), ["loan_id"], spread_by="update_id"
    )


def weekly_npa_inflow(npa_updates: DataFrame) -> DataFrame:
    """Aggregate ``get_npa_updates`` output by bank and week: update count, loan count, exposure."""
    per_loan = npa_updates.groupBy("bank", "week_start", "loan_id", "amount").count()
    return per_loan.groupBy("bank", "week_start").agg(
        F.sum("count").alias("notice_count"),
        F.count("*").alias("loan_count"),
        (F.sum("amount") / MILLION).alias("exposure_mn"),
    )


def _status_index(column: str) -> Column:
    return (array_position(lit(list(LOAN_STATUSES)), col(column)) - 1).cast("int")


def with_roll_rate(transitions: DataFrame, key: str = "bank") -> DataFrame:
    """Add ``roll_rate``: each row's share of all transitions with its ``key`` and source status."""
    transition_count = when(col("to_status").isNotNull(), col("move_count"))
    source_total = F.sum(transition_count).over(Window.partitionBy(key, "from_status"))
    return transitions.withColumn("roll_rate", transition_count / source_total)
