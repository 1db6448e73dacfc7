"""Alert, while a feed lands, for claims whose policy's premium has not arrived in time.

Every task first reduces its part of a batch to the earliest premium of each
policy and the earliest row of each claim. Keyed state then remembers them,
and a timer runs out when the feed has moved past a claim's due time. A key holds
many policies, as each call of the state function costs far more than a row.
Claims of one policy are dealt to several keys, which all hear of its premium,
so that a policy with very many claims is no bottleneck.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from casualty.config import GL_ASL_CODES
from casualty.functions.cleaning import normalize_asl_sql, null_sentinel_sql
from casualty.schemas import LANDED_SCHEMA

ALERTS = "policy_id string, claim_id string, claim_loaded_at timestamp, due_at timestamp"
#: Times in the state are microseconds: when each policy's premium came, and its claims that still matter. Those that
#: raised an alert stay, so that resent rows raise no second one.
STATE = "paid array<string>, premium array<long>, policies array<string>, claims array<string>, loaded array<long>, alerted array<boolean>"
DAY = 86_400_000_000
#: Milliseconds that the watermark stays behind the feed, so that rows as late as the last batch's latest still count.
BEHIND = 1


def _earliest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first row of each policy and claim, each with the time that the feed has reached."""
    for frame in frames:
        first = frame.groupby(["policy_id", "claim_id"], as_index=False, dropna=False)["loaded"].min()
        yield first.assign(reached=pd.to_datetime(frame["loaded"].max(), unit="us", utc=True))


def raise_alerts(patience: int):
    """The state function: alerts for the claims of one key whose ``patience`` (microseconds) has run out."""

    def advance(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] < 0:  # rows that only tell how far the feed has come
            return
        paid, premium, *known = state.get if state.exists else ([],) * 6
        premiums = [pd.DataFrame({"policy_id": paid, "loaded": premium})]
        claims = [pd.DataFrame(dict(zip(("policy_id", "claim_id", "loaded", "alerted"), known, strict=True)))]
        for frame in frames:
            premiums.append(frame.loc[frame["claim_id"].isna(), ["policy_id", "loaded"]])
            claims.append(frame.loc[frame["claim_id"].notna(), ["policy_id", "claim_id", "loaded"]].assign(alerted=False))
        premium = pd.concat([p.astype({"loaded": "int64"}) for p in premiums]).groupby("policy_id")["loaded"].min()
        own = pd.concat([c.astype({"loaded": "int64", "alerted": bool}) for c in claims])
        own = own.groupby(["policy_id", "claim_id"], as_index=False).agg({"loaded": "min", "alerted": "max"})
        place = premium.index.get_indexer(own["policy_id"])
        has_premium = pd.Series(place >= 0, own.index)
        came = pd.Series(premium.to_numpy()[place] if len(premium) else 0, own.index)
        in_time = has_premium & (came <= own["loaded"] + patience)
        now = (state.getCurrentWatermarkMs() + BEHIND) * 1000
        due = ~own["alerted"] & ~in_time & (own["loaded"] + patience < now)
        alerts = own[due]
        own["alerted"] |= due
        # with its premium there, a policy's later claims need no watching, and neither do those alerted
        own = own[~has_premium | (~own["alerted"] & ~in_time)]
        state.update((premium.index.tolist(), premium.tolist(), *(own[c].tolist() for c in ("policy_id", "claim_id", "loaded", "alerted"))))
        waiting = own.loc[~own["alerted"], "loaded"]
        if len(waiting):
            state.setTimeoutTimestamp(max((int(waiting.min()) + patience) // 1000 - BEHIND, state.getCurrentWatermarkMs() + 1))
        if len(alerts):
            time = lambda t: pd.to_datetime(t, unit="us", utc=True)
            yield pd.DataFrame({"policy_id": alerts["policy_id"], "claim_id": alerts["claim_id"], "claim_loaded_at": time(alerts["loaded"]), "due_at": time(alerts["loaded"] + patience)})

    return advance


def premium_alerts(feed: DataFrame, *, days: int = 30, parts: int = 4, keys: int = 256) -> DataFrame:
    """One row per GL claim of a streamed feed whose policy has no premium row within ``days`` of the claim's first row.

    The feed lands in the order of ``loaded_at``. An alert comes once a row
    later than its due time has landed. Premium rows are those without claim
    number, of any line; rows without policy number are ignored. ``keys`` is
    the number of states that share the policies; a stream keeps it for life.
    """
    gl = ", ".join(f"'{c}'" for c in GL_ASL_CODES)
    claim = null_sentinel_sql("claim_nbr")
    counts = f"pol_nbr IS NOT NULL AND ({claim} IS NULL OR {normalize_asl_sql('asl')} IN ({gl}))"
    rows = feed.selectExpr(f"CASE WHEN {counts} THEN trim(pol_nbr) END AS policy_id", f"CASE WHEN {counts} THEN {claim} END AS claim_id", "unix_micros(loaded_at) AS loaded")
    first = rows.mapInPandas(_earliest, "policy_id string, claim_id string, loaded long, reached timestamp").withWatermark("reached", f"{BEHIND} milliseconds")
    dealt = first.selectExpr(
        "*", f"explode(if(claim_id IS NULL, sequence(0, {parts - 1}), array(pmod(hash(claim_id), {parts})))) AS part"
    )
    shared = dealt.withColumn("key", F.expr(f"if(policy_id IS NULL, -1, pmod(hash(policy_id, part), {keys}))"))
    return shared.groupBy("key").applyInPandasWithState(raise_alerts(days * DAY), ALERTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def start_alert_stream(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, *, days: int = 30, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Process every file landed since the last run and append the alerts that have come due to ``sink``, then stop."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    alerts = premium_alerts(reader.parquet(landing), days=days)
    return alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink)
