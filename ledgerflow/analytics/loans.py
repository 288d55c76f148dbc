"""Reports on raw loans and their payments. Exact duplicate rows are treated as redeliveries and counted once."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import finite_or_null
from ledgerflow.functions.predicates import is_finite, not_null
from ledgerflow.functions.temporal import parse_date
from ledgerflow.functions.text import normalize_text
from ledgerflow.operators.joins import lookup
from ledgerflow.operators.rows import parse_or_drop
from ledgerflow.operators.skew import before_fan_out, apply_per_key

MAX_TERM_MONTHS = 600
# An outstanding balance below this is written off and the loan is treated as repaid.
REPAID_BALANCE_THRESHOLD = 1.0
# Loans with no payment for at least this many months all fall into the final arrears stage.
MAX_ARREARS_STAGE = 4


def filter_valid_loans(raw_loans: DataFrame) -> DataFrame:
    """Return loans with non-null loan and customer IDs and a finite amount."""
    return raw_loans.filter(not_null("loan_id", "customer_id") & is_finite("amount"))


def filter_completed_payments(raw_payments: DataFrame, as_of: date) -> DataFrame:
    """Return distinct completed payments with non-null IDs, a finite amount and a valid date on or before ``as_of``."""
    completed = raw_payments.filter(
        not_null("payment_id", "loan_id")
        & is_finite("amount")
        & (normalize_text("status") == "completed")
    )
    parsed_payments = parse_or_drop(
        completed, "payment_date", parse_date("payment_date")
    )
    return parsed_payments.filter(F.col("payment_date") <= as_of).distinct()


def compute_repayment_status(
    raw_loans: DataFrame, raw_payments: DataFrame, as_of: date
) -> DataFrame:
    """Return each loan's principal, total paid through ``as_of`` and days since its last payment."""
    loans = (
        filter_valid_loans(raw_loans)
        .groupBy("loan_id")
        .agg(F.max("amount").alias("principal"))
    )

    def aggregate_payments(payments: DataFrame) -> DataFrame:
        per_loan = filter_completed_payments(payments, as_of).groupBy("loan_id")
        return per_loan.agg(
            F.count("*").alias("payment_count"),
            F.sum("amount").alias("paid_total"),
            F.max("payment_date").alias("last_payment_date"),
        )

    payment_totals = apply_per_key(
        raw_payments.filter(not_null("loan_id")), ["loan_id"], aggregate_payments
    )
    return loans.join(payment_totals, "loan_id", "left").withColumns(
        {
            "payment_count": F.coalesce("payment_count", F.lit(0)),
            "paid_total": F.coalesce("paid_total", F.lit(0.0)),
            "days_since_payment": F.datediff(F.lit(as_of), "last_payment_date"),
        }
    )


def summarize_portfolio(raw_loans: DataFrame) -> DataFrame:
    """Compute loan count, principal and principal-weighted rate by type and status (detail), by type, and overall.

    Subtotals are rolled up from the aggregated detail rows to avoid replicating every loan for each grouping level.
    """
    detail = (
        filter_valid_loans(raw_loans)
        .filter(F.col("amount") > 0)
        .distinct()
        .groupBy(
            normalize_text("loan_type").alias("loan_type"),
            normalize_text("status").alias("status"),
        )
        .agg(
            F.count("*").alias("loans"),
            F.sum("amount").alias("lent"),
            F.sum(F.when(is_finite("interest_rate"), F.col("amount"))).alias("priced"),
            F.sum(finite_or_null("interest_rate") * F.col("amount")).alias("weighted"),
        )
    )
    level = (
        F.when(F.grouping("loan_type") == 1, "all")
        .when(F.grouping("status") == 1, "type")
        .otherwise("detail")
    )
    return (
        detail.rollup("loan_type", "status")
        .agg(
            level.alias("summary_level"),
            F.sum("loans").alias("loan_count"),
            F.sum("lent").alias("principal"),
            F.try_divide(F.sum("weighted"), F.sum("priced")).alias("weighted_rate"),
        )
        .select(
            "summary_level",
            "loan_type",
            "status",
            "loan_count",
            "principal",
            "weighted_rate",
        )
    )


def build_amortization_schedule(loans: DataFrame) -> DataFrame:
    """Return one row per layout B loan and monthly instalment: fixed payment, interest and remaining balance."""
    principal = F.col("loan_amount")
    term = F.col("loan_term")
    instalment = F.col("instalment")
    rate = F.col("rate")
    log_growth = F.col("growth")
    total_growth = F.col("total_growth")

    def compute_balance_after(instalments_paid: Column) -> Column:
        # expm1 and log1p keep (1 + r)^n - 1 accurate for rates close to zero.
        remaining_fraction = (
            total_growth - F.expm1(log_growth * instalments_paid)
        ) / total_growth
        return principal * F.when(
            rate == 0, (term - instalments_paid) / term
        ).otherwise(remaining_fraction)

    return (
        loans.filter(
            not_null("loan_id")
            & _has_valid_terms("loan_amount")
            & term.between(1, MAX_TERM_MONTHS)
        )
        .select("loan_id", "loan_amount", "interest_rate", "loan_term")
        .distinct()
        .transform(before_fan_out)
        .withColumn("rate", _monthly_rate())
        .withColumn("growth", F.log1p(rate))
        .withColumn("total_growth", F.expm1(log_growth * term))
        .withColumn(
            "payment",
            principal
            * F.when(rate == 0, 1 / term).otherwise(rate + rate / total_growth),
        )
        .withColumn("instalment", F.explode(F.sequence(F.lit(1), term)))
        .select(
            "loan_id",
            "instalment",
            "payment",
            (rate * compute_balance_after(instalment - 1)).alias("interest"),
            compute_balance_after(instalment).alias("remaining"),
        )
    )


def compute_interest_rollforward(
    raw_loans: DataFrame, raw_payments: DataFrame, as_of: date
) -> DataFrame:
    """Return each loan's balance (``owed``) after the month of ``as_of``, and its ``repaid_month`` if paid off.

    Each month after the first accrues interest and subtracts that month's payments. Payments are summed by month
    before being collected, so each loan's map has at most one entry per month.
    """
    parsed_loans = parse_or_drop(
        raw_loans.filter(not_null("loan_id")), "start_date", parse_date("start_date")
    )
    loans = (
        parsed_loans.filter(_has_valid_terms("amount") & (F.col("start_date") <= as_of))
        .select("loan_id", "amount", "interest_rate", "start_date")
        .distinct()
    )

    def collect_monthly_payments(payments: DataFrame) -> DataFrame:
        return (
            filter_completed_payments(payments, as_of)
            .groupBy("loan_id", _month_number(F.col("payment_date")).alias("month"))
            .agg(F.sum("amount").alias("amount"))
            .groupBy("loan_id")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("month", "amount"))).alias(
                    "paid"
                )
            )
        )

    def build_state(balance: Column, repaid_month: Column) -> Column:
        return F.struct(
            balance.alias("owed"), repaid_month.cast("int").alias("repaid_in")
        )

    def advance_month(acc: Column, month: Column) -> Column:
        balance = acc["owed"] * (1 + _monthly_rate()) - F.coalesce(
            F.try_element_at("paid", month), F.lit(0.0)
        )
        return (
            F.when(acc["repaid_in"].isNotNull(), acc)
            .when(balance < REPAID_BALANCE_THRESHOLD, build_state(F.lit(0.0), month))
            .otherwise(build_state(balance, F.lit(None)))
        )

    monthly_payments = apply_per_key(
        raw_payments.filter(not_null("loan_id")), ["loan_id"], collect_monthly_payments
    )
    start_month = _month_number(F.col("start_date"))
    end_month = _month_number(F.lit(as_of))
    months = F.slice(F.sequence(start_month, end_month), 2, end_month - start_month)
    final_state = F.aggregate(
        months, build_state(F.col("amount"), F.lit(None)), advance_month
    )
    return (
        lookup(loans, monthly_payments, ["loan_id"], probe=raw_loans)
        .withColumn("final", final_state)
        .select(
            *loans.columns,
            "final.owed",
            _month_start(F.col("final.repaid_in")).alias("repaid_month")
        )
    )


def compute_roll_rates(
    raw_loans: DataFrame, raw_payments: DataFrame, as_of: date
) -> DataFrame:
    """Count monthly transitions between arrears stages, with each one's share of the loans in ``from_stage``.

    A loan's stage is the number of months since its last payment or its start. Loans are tracked from the month
    after they start through the month of ``as_of`` or, if closed, the month of their last payment.
    """
    start_month = F.col("started")
    loans = (
        parse_or_drop(
            filter_valid_loans(raw_loans), "start_date", parse_date("start_date")
        )
        .groupBy("loan_id")
        .agg(
            _month_number(F.min("start_date")).alias("started"),
            F.max("amount").alias("principal"),
            F.bool_or(normalize_text("status") == "closed").alias("closed"),
        )
    )

    def collect_payment_months(payments: DataFrame) -> DataFrame:
        per_loan = (
            filter_completed_payments(payments, as_of)
            .filter(F.col("amount") > 0)
            .groupBy("loan_id")
        )
        return per_loan.agg(
            F.collect_set(_month_number(F.col("payment_date"))).alias("paid")
        )

    def get_arrears_stage(month: Column) -> Column:
        candidate_stages = [
            F.when(
                (month - months_ago == start_month)
                | F.array_contains("paid", month - months_ago),
                months_ago,
            )
            for months_ago in range(MAX_ARREARS_STAGE)
        ]
        return F.coalesce(*candidate_stages, F.lit(MAX_ARREARS_STAGE))

    month = F.col("month")
    end_month = F.when(F.col("closed"), F.array_max("paid")).otherwise(
        _month_number(F.lit(as_of))
    )
    transitions = (
        loans.join(
            apply_per_key(
                raw_payments.filter(not_null("loan_id")),
                ["loan_id"],
                collect_payment_months,
            ),
            "loan_id",
            "left",
        )
        .withColumn(
            "month",
            F.explode(
                F.when(end_month > start_month, F.sequence(start_month + 1, end_month))
            ),
        )
        .groupBy(
            "month",
            get_arrears_stage(month - 1).alias("from_stage"),
            get_arrears_stage(month).alias("to_stage"),
        )
        .agg(F.count("*").alias("loan_count"), F.sum("principal").alias("principal"))
    )
    roll_rate = F.col("loan_count") / F.sum("loan_count").over(
        Window.partitionBy("month", "from_stage")
    )
    return transitions.select(
        _month_start(month).alias("month_start"),
        *transitions.columns[1:],
        roll_rate.alias("roll_rate")
    )


def _has_valid_terms(principal_col: str) -> Column:
    return (
        is_finite(principal_col)
        & (F.col(principal_col) > 0)
        & F.col("interest_rate").between(0, 100)
    )


def _monthly_rate() -> Column:
    """Convert the annual interest rate from a percentage to a monthly decimal rate."""
    return F.col("interest_rate") / 1200


def _month_number(date_col: Column) -> Column:
    """Convert a date to the number of months since January 1970."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def _month_start(month_number: Column) -> Column:
    return F.add_months(F.lit(date(1970, 1, 1)), month_number)
