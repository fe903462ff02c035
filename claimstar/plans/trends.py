"""Denial rate trends and claim status transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, datediff, expr, lead, lit, unix_micros

from claimstar.functions.dates import MICROSECONDS_PER_DAY
from claimstar.model.measures import rate_with_min_volume
from claimstar.model.star import Star
from claimstar.operators.numbering import running_total
from claimstar.plans.cleaning import claim_versions
from claimstar.schema import DIM_DATE, MIN_CLAIMS, VERSION_ORDER
from claimstar.sources.scratch import keeps_only_result, materialize


def rolling_denial_rate(
    star: Star, window_days: int = 30, min_claims: int = MIN_CLAIMS
) -> DataFrame:
    """Compute each payer's trailing denial rate for every calendar day from its first to its last service date.

    The windows run on one aggregated row per payer and day. Service dates far outside the date dimension are clamped
    to just beyond the range its windows cover, so a mistyped year does not generate centuries of empty days.
    """
    calendar = star.members(DIM_DATE).select("date_key")
    date_bounds = calendar.selectExpr(
        f"struct(min(date_key) - {window_days:d} AS before, max(date_key) + 1 AS after)"
    )
    claims = star.claims().withColumn("reach", date_bounds.scalar())
    clamped_date = expr(
        "least(greatest(service_date, reach.before), reach.after) AS service_date"
    )
    daily = claims.groupBy("payer_id", clamped_date).agg(
        expr("count(*) AS claims"), expr("count_if(is_denied = 1) AS denials")
    )

    payer_window = Window.partitionBy("payer_id").orderBy("service_date")
    days_to_next = datediff(lead("service_date").over(payer_window), "service_date")
    gaps = daily.withColumn("gap", coalesce(days_to_next, lit(1)))
    gap_filled = gaps.select(
        "*", expr("explode(sequence(0, gap - 1)) AS step")
    ).selectExpr(
        "payer_id",
        "date_add(service_date, step) AS service_date",
        "if(step = 0, claims, 0) AS claims",
        "if(step = 0, denials, 0) AS denials",
    )
    trailing_window = payer_window.rowsBetween(1 - window_days, 0)
    rolling_totals = gap_filled.select(
        "payer_id",
        expr("service_date AS date_key"),
        F.sum("claims").over(trailing_window).alias("total_claims"),
        F.sum("denials").over(trailing_window).alias("denied_claims"),
    )
    in_calendar = rolling_totals.join(calendar, "date_key", "left_semi").select(
        *rolling_totals.columns
    )
    return in_calendar.withColumn(
        "rate_min_volume",
        rate_with_min_volume("denied_claims", "total_claims", min_claims),
    )


def decompose_denial_rate_change(star: Star, by: str = "payer_name") -> DataFrame:
    """Decompose the month-over-month change in the overall denial rate into rate and mix effects per group.

    The overall rate can rise even if no payer's rate does, because volume shifts to payers with higher rates.
    `rate_effect` is the group's rate change times its mean claim share, and `mix_effect` is its share change times
    its mean rate. Together they sum exactly to the month's change. A group present in only one of the two months has
    only a mix effect. A month is excluded if the previous month has no claims.
    """
    monthly = star.totals([by, "month_start"], ["claims", "denials"]).selectExpr(
        "*",
        "claims / sum(claims) OVER (PARTITION BY month_start) AS share",
        "denials / claims AS rate",
    )
    # Emit each row twice: as current values for its own month and as prior values for the next.
    exploded = monthly.selectExpr("*", "explode(array(0, 1)) AS months_later")
    with_prior = exploded.groupBy(
        expr("add_months(month_start, months_later) AS service_month"), by
    ).agg(
        expr("sum(if(months_later = 0, share, 0)) AS claim_share"),
        expr("sum(if(months_later = 1, share, 0)) AS prior_share"),
        expr("max(if(months_later = 0, rate, NULL)) AS denial_rate"),
        expr("max(if(months_later = 1, rate, NULL)) AS prior_rate"),
    )
    month_window = "OVER (PARTITION BY service_month)"
    effects = with_prior.selectExpr(
        "*",
        "coalesce(denial_rate - prior_rate, 0) * (claim_share + prior_share) / 2 AS rate_effect",
        "(claim_share - prior_share) * coalesce((denial_rate + prior_rate) / 2, denial_rate, prior_rate) AS mix_effect",
        f"max(claim_share) {month_window} > 0 AND max(prior_share) {month_window} > 0 AS is_comparable",
    )
    return effects.where("is_comparable").drop("is_comparable")


@keeps_only_result
def status_transitions(feed: DataFrame) -> DataFrame:
    """Count claim status transitions, with the average and maximum days spent in the previous status.

    Durations start at the version that entered the status. Later versions with the same status do not reset them.
    """
    versions = (
        claim_versions(feed)
        .select("claim_id", *VERSION_ORDER, "claim_status")
        .distinct()
    )
    status_changes = (
        _with_previous_version(versions)
        .where("NOT claim_status <=> from_status")
        .select(*versions.columns)
    )
    transitions = _with_previous_version(status_changes).where(
        "from_status IS NOT NULL"
    )
    days_in_status = (
        unix_micros("changed_at") - unix_micros("since")
    ) / MICROSECONDS_PER_DAY
    return transitions.groupBy("from_status", expr("claim_status AS to_status")).agg(
        expr("count(*) AS transitions"),
        avg(days_in_status).alias("avg_days"),
        F.max(days_in_status).alias("max_days"),
    )


def _with_previous_version(versions: DataFrame) -> DataFrame:
    """Add the status and timestamp of each claim's previous version as `from_status` and `since`.

    Uses a self-join on version number instead of a window partitioned by claim, so a skewed claim ID with many
    versions is distributed across tasks.
    """
    ordered = running_total(
        materialize(versions, "versions"),
        "claim_id",
        VERSION_ORDER,
        lit(1),
        "version_no",
    )
    numbered = materialize(ordered, "numbered-versions")
    previous = numbered.selectExpr(
        "claim_id",
        "version_no + 1 AS version_no",
        "claim_status AS from_status",
        "changed_at AS since",
    )
    return numbered.join(previous, ["claim_id", "version_no"], "left")
