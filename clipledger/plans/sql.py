"""Building blocks for the DuckDB statements that restate each query, and against which the queries are tested."""

from clipledger.sources.schemas import ONLINE_HEADER


def parse_date(text: str) -> str:
    """SQL for the date that a ``yyyyMMdd`` text spells."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') AND {text} >= '0001' "
        f"THEN try_strptime({text}, '%Y%m%d')::DATE END"
    )


def parse_number(text: str) -> str:
    """SQL for the finite number that a text spells."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_integer(text: str) -> str:
    """SQL for the 32-bit integer that a text spells."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({text}, ' ') AS INTEGER) END"


def share_of_days(first: int, last: int) -> str:
    """SQL for the share of a group's ``used_on`` days in a part of the month, half up to six decimals in integers."""
    uses = f"count(*) FILTER (day(used_on) BETWEEN {first} AND {last})"
    return f"((2000000 * {uses} + count(*)) // (2 * count(*))) / 1e6"


def auc(scored: str, by: str) -> str:
    """SQL for the AUC of each group of a relation with ``score`` and ``redeemed``, from average ranks."""
    return f"""
    SELECT {by}, count(*) FILTER (redeemed) AS positives, count(*) FILTER (NOT redeemed) AS negatives,
           (sum(mean_rank) FILTER (redeemed) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mean_rank
          FROM {scored})
    GROUP BY {by}"""


SAMPLE_COUNTS = """
    count(*) FILTER (coupon_id IS NOT NULL AND date_used IS NULL) AS negative,
    count(*) FILTER (coupon_id IS NULL AND date_used IS NOT NULL) AS normal,
    count(*) FILTER (coupon_id IS NOT NULL AND date_used IS NOT NULL) AS positive"""

REDEMPTION_COUNTS = """
    count(*) AS receipts, count(*) FILTER (redeemed) AS redeemed, avg(redeemed::INTEGER) AS redemption_rate"""

MONTH_SHARES = f"{share_of_days(1, 10)} AS p_early, {share_of_days(11, 20)} AS p_mid, {share_of_days(21, 31)} AS p_late"

ONLINE = f"""(
    SELECT nullif(f[1], 'null') AS user_id, {parse_integer("f[2]")} AS merchant_id, nullif(f[3], 'null') AS action,
           nullif(f[4], 'null') AS coupon_id, nullif(f[5], 'null') AS discount_rate,
           nullif(f[6], 'null') AS date_received, nullif(f[7], 'null') AS date_used
    FROM (SELECT string_split(line, ',') AS f FROM online_lines WHERE line <> '{ONLINE_HEADER}')
    WHERE len(f) >= 7)"""

DATED_LEDGER = f"""(
    SELECT *, {parse_date("date_received")} AS received_on, {parse_date("date_used")} AS used_on FROM offline_ledger)"""

RECEIPTS = f"""(
    SELECT *, (used_on - received_on)::INTEGER AS delay_days, coalesce(delay_days BETWEEN 0 AND 15, false) AS redeemed
    FROM {DATED_LEDGER} WHERE coupon_id IS NOT NULL AND received_on IS NOT NULL)"""

DISCOUNT_TERMS = f"""
    coalesce(contains(discount_rate, ':'), false)::DOUBLE AS is_manjian,
    if(is_manjian = 1, {parse_number("split_part(discount_rate, ':', 1)")}, 0) AS manjian_threshold,
    if(is_manjian = 1, {parse_number("split_part(discount_rate, ':', 2)")}, 0) AS manjian_reduction,
    coalesce(CASE WHEN manjian_threshold > 0 THEN (manjian_threshold - manjian_reduction) / manjian_threshold END,
             {parse_number("discount_rate")}, 1) AS discount_rate_f"""

LATEST_REPORTS = """(
    SELECT * FROM offline_updates
    WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL AND coupon_id IS NOT NULL AND date_received IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, merchant_id, coupon_id, date_received
                               ORDER BY reported_at DESC, update_id DESC) = 1)"""
