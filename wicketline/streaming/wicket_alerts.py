"""Alerts for fallen wickets, each given once while snapshots land.

Spark keeps one number for every innings: the most wickets that any snapshot landed so far has shown. Late and repeated
snapshots show no more than that, so they raise no alert.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.shipping import by_value
from ..functions.snapshot import m
from ..functions.values import lenient_long, scoreboard_part
from ..operators import feed as FD
from ..sources.feed import SCHEMAS

by_value(__name__)

ALERT = "match_id bigint, team_id bigint, innings int, wickets bigint, fallen bigint, runs bigint, landed bigint"
NO_RUNS = -1


def new_wickets(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alerts of one innings in a batch. Snapshots that landed at the same time count as one, the furthest of them."""
    highest = state.get[0] if state.exists else 0
    shown: dict[int, tuple[int, int]] = {}
    for batch in batches:
        for landed, wickets, runs in zip(*(batch[c].tolist() for c in ("landed", "wickets", "runs"))):
            if wickets > highest:
                shown[landed] = max(shown.get(landed, (0, NO_RUNS)), (wickets, runs))
    alerts = []
    for landed, (wickets, runs) in sorted(shown.items()):
        if wickets > highest:
            alerts.append((*key, wickets, wickets - highest, runs, landed))
            highest = wickets
    state.update((highest,))
    yield pd.DataFrame(alerts, columns=["match_id", "team_id", "innings", "wickets", "fallen", "runs", "landed"])


def wicket_alerts(events: DataFrame) -> DataFrame:
    """Alerts of a stream of landed snapshots that arrive in the order of ``landed_at``."""
    snaps = FD.snapshots(events, distinct=False)
    sides = F.array(*[F.struct(lenient_long(m(f"team_{side}_id")).alias("team_id"), m(f"team_{side}_scores").alias("scores")) for side in "ab"])
    innings = snaps.select("match_id", F.unix_micros("landed_at").alias("landed"), F.inline(sides)).select(
        "match_id", "team_id", "landed", F.posexplode(F.split("scores", " & ")).alias("place", "part"))
    scores = innings.select(
        "match_id", "team_id", (F.col("place") + 1).cast("int").alias("innings"), "landed", scoreboard_part("part", 1).alias("wickets"),
        F.coalesce(scoreboard_part("part", 0), F.lit(NO_RUNS)).alias("runs")).filter("team_id is not null and wickets > 0")
    return scores.groupBy("match_id", "team_id", "innings").applyInPandasWithState(
        new_wickets, ALERT, "highest bigint", "append", GroupStateTimeout.NoTimeout)


def alerts_stream(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int = 1000,
                  processing_time: str | None = None) -> StreamingQuery:
    """Writes the alerts of each batch of landing events under ``source`` to ``out/batch_id=<n>``.

    A batch that was stopped is written again from the state before it, so no alert is lost or repeated. Without
    ``processing_time`` the stream ends once it has read what is there.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    events = spark.readStream.schema(SCHEMAS["snapshot_lines"]).option("maxFilesPerTrigger", max_files).parquet(source)
    writer = wicket_alerts(events).writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far, with the landing time of the snapshot that showed the wicket."""
    return spark.read.schema(ALERT).parquet(out).select(
        "match_id", "team_id", "innings", "wickets", "fallen", F.when(F.col("runs") != NO_RUNS, F.col("runs")).alias("runs"),
        F.timestamp_micros("landed").alias("alerted_at"))
