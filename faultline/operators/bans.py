"""Client bans triggered by error bursts, with exponential backoff. All times are epoch seconds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from faultline.functions.clock import DAY, HOUR
from faultline.operators.bursts import BURST_SECONDS, BURST_THRESHOLD
from faultline.operators.ordered import with_bounded_window
from faultline.operators.scaling import skew_safe_join
from faultline.operators.selection import drop_nulls

BAN_COLUMNS = ("ip", "ban_no", "ban_start", "ban_end")

# Sentinel that precedes any real timestamp.
MIN_EPOCH_SECOND = -(2**62)


@dataclass(frozen=True)
class BanRule:
    """Bans a client from the next second after more than ``threshold`` unblocked errors in ``seconds``, across all URLs.

    The first ban lasts ``first_ban_seconds``. Each subsequent ban doubles in duration, up to ``longest_ban_seconds``.
    """

    threshold: int = BURST_THRESHOLD
    seconds: int = BURST_SECONDS
    first_ban_seconds: int = 600
    longest_ban_seconds: int = DAY

    def __post_init__(self) -> None:
        if not 1 <= self.seconds <= self.first_ban_seconds <= self.longest_ban_seconds:
            raise ValueError(
                "a burst lasts a second at least, a ban at least as long, and no ban beyond the longest"
            )

    def next_ban(self, last_ban: Column, second: Column) -> Column:
        """Build the ban triggered by a burst at ``second``, assuming ``last_ban`` has expired."""
        uncapped_duration = self.first_ban_seconds * F.pow(2, last_ban["ban_no"])
        duration = F.least(uncapped_duration, F.lit(self.longest_ban_seconds)).cast(
            "long"
        )
        return _ban_struct(last_ban["ban_no"] + 1, second + 1, second + 1 + duration)


def find_client_bursts(activity: DataFrame, rule: BanRule) -> DataFrame:
    """Find bursts in (ip, second, error_count) rows, ignoring bans, and return them as (ip, second, since).

    ``second`` is the end of the burst and ``since`` is the latest start for which it exceeds the threshold,
    so the burst remains valid if no ban extends to ``since``.
    """

    def compute_burst_start(window: WindowSpec) -> dict[str, Column]:
        def get_candidate_start(lookback: int) -> Column:
            error_count = F.sum("error_count").over(window.rangeBetween(-lookback, 0))
            return F.when(error_count > rule.threshold, F.col("second") - lookback)

        return {"since": F.coalesce(*map(get_candidate_start, range(rule.seconds)))}

    candidates = with_bounded_window(
        activity.filter(F.col("error_count") > 0).select("ip", "second", "error_count"),
        compute_burst_start,
        keys=["ip"],
        position=F.col("second"),
        block_size=max(HOUR, rule.seconds),
        before=rule.seconds - 1,
    )
    return drop_nulls(candidates, "since").select("ip", "second", "since")


def issue_bans(bursts: DataFrame, existing_bans: DataFrame, rule: BanRule) -> DataFrame:
    """Return the new bans triggered after ``existing_bans``. Both use ``BAN_COLUMNS``, with an exclusive end.

    Each ban determines which burst counts next, so a client's bursts are processed sequentially. There is at most
    one burst per second of the input time range, regardless of the client's request volume.
    """
    ban_history = existing_bans.select("ip", F.struct(*BAN_COLUMNS[1:]).alias("last"))
    events = bursts.select("ip", F.struct("second", "since").alias("burst"))
    clients = events.unionByName(ban_history, allowMissingColumns=True).groupBy("ip")
    clients = clients.agg(
        F.sort_array(F.collect_list("burst")).alias("bursts"),
        F.max("last").alias("last"),
    )

    def apply_burst(bans: Column, burst: Column) -> Column:
        last_ban = F.element_at(bans, -1)
        updated_bans = F.array_append(bans, rule.next_ban(last_ban, burst["second"]))
        return F.when(burst["since"] >= last_ban["ban_end"], updated_bans).otherwise(
            bans
        )

    sentinel_ban = _ban_struct(
        F.lit(0), F.lit(MIN_EPOCH_SECOND), F.lit(MIN_EPOCH_SECOND)
    )
    bans = F.aggregate(
        "bursts",
        F.array(F.when(F.col("last").isNull(), sentinel_ban).otherwise(F.col("last"))),
        apply_burst,
    )
    return clients.select("ip", F.inline(F.slice(bans, 2, F.size("bursts"))))


def join_active_bans(activity: DataFrame, bans: DataFrame) -> DataFrame:
    """Inner-join (ip, second, ...) rows to the bans active at that second, bucketing by hour to limit fan-out."""
    hours = F.sequence(
        F.floor(F.col("ban_start") / HOUR), F.floor((F.col("ban_end") - 1) / HOUR)
    )
    bans_by_hour = bans.select(*BAN_COLUMNS, F.explode(hours).alias("hour"))
    joined = skew_safe_join(
        activity.withColumn("hour", F.floor(F.col("second") / HOUR)),
        bans_by_hour,
        ["ip", "hour"],
    )
    return joined.filter(
        (F.col("second") >= F.col("ban_start")) & (F.col("second") < F.col("ban_end"))
    ).drop("hour")


def _ban_struct(ban_no: Column, start: Column, end: Column) -> Column:
    return F.struct(
        ban_no.alias("ban_no"), start.alias("ban_start"), end.alias("ban_end")
    )
