"""Alert state kept inside a stream: pending, firing and notified, per rule and instance.

The rule evaluations arrive in event time.  Every rule and instance keeps a few numbers: since
when each of its series (one per volume) is pending and firing, since when the group fires as a
whole, and which notices are still to come.  Event-time timers send these even if no further
evaluation arrives.  The stream's checkpoint holds the state, and its file sink takes each
update once, also after a restart.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from opsight.operators.alerts import RULE_HOLDS, _interval_seconds
from opsight.streaming.logs import file_stream

SECOND = 1_000_000
UPDATE = ("rule string, instance string, step long, kind string, volume string, state string, pending_since timestamp, "
          "firing_since timestamp, last_notified timestamp, notice_time timestamp")


class AlertGroup:
    """All series of one rule and instance.  Times are microseconds since 1970."""

    def __init__(self, hold: int, delay: int, repeat: int, saved: str | None = None):
        self.hold, self.delay, self.repeat = hold, delay, repeat
        known = json.loads(saved) if saved else {}
        self.series: dict[str | None, list[int | None]] = {v: [p, f] for v, p, f in known.get("series", [])}
        self.next_repeat: int | None = known.get("next_repeat")  # set while the group fires
        self.coming: list[tuple[int, str]] = [(t, k) for t, k in known.get("coming", [])]
        self.notified: int | None = known.get("notified")
        self.step: int = known.get("step", 0)
        self.sent: list[tuple[int, str]] = []

    def save(self) -> str:
        return json.dumps({"series": [[v, *s] for v, s in self.series.items()], "next_repeat": self.next_repeat,
                           "coming": self.coming, "notified": self.notified, "step": self.step})

    def send_until(self, time: int) -> None:
        """Send all notices that are due before ``time``."""
        due = [n for n in self.coming if n[0] < time]
        self.coming = [n for n in self.coming if n[0] >= time]
        while self.next_repeat is not None and self.next_repeat < time:
            due.append((self.next_repeat, "repeat"))
            self.next_repeat += self.repeat
        for notice in sorted(due):
            self.sent.append(notice)
            self.notified = notice[0]

    def evaluate(self, time: int, results: list[tuple[str | None, bool]]) -> None:
        """Take all of the group's evaluations of one instant."""
        self.send_until(time)
        for volume, active in results:
            pending, firing = self.series.get(volume, (None, None))
            if not active:
                pending = firing = None
            else:
                pending = time if pending is None else pending
                firing = time if firing is None and time - pending >= self.hold else firing
            self.series[volume] = [pending, firing]
        fires = any(firing is not None for _, firing in self.series.values())
        if fires and self.next_repeat is None:
            self.coming.append((time + self.delay, "firing"))
            self.next_repeat = time + self.delay + self.repeat
        elif not fires and self.next_repeat is not None:
            self.coming.append((time + self.delay, "resolved"))
            self.next_repeat = None

    def next_due(self) -> int | None:
        times = [t for t, _ in self.coming] + ([self.next_repeat] if self.next_repeat is not None else [])
        return min(times, default=None)


def _stamp(micros: int | None) -> pd.Timestamp:
    return pd.NaT if micros is None else pd.Timestamp(micros, unit="us")


def follow_alerts(holds: dict[str, int], delay: int, repeat: int):
    def update(key: tuple[str, str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rule, instance = key
        group = AlertGroup(holds[rule], delay, repeat, state.get[0] if state.exists else None)
        watermark = state.getCurrentWatermarkMs()
        if not state.hasTimedOut:
            rows = pd.concat(list(frames))
            times = rows["eval_time"].astype("datetime64[us]").astype("int64")
            for time, now in rows.assign(time=times).sort_values("time").groupby("time"):
                volumes = [v if isinstance(v, str) else None for v in now["volume"]]
                group.evaluate(int(time), list(zip(volumes, now["on"], strict=True)))
        group.send_until(watermark * 1000)
        group.step += 1
        out = [(rule, instance, group.step, "state", volume, "inactive" if pending is None else "pending" if firing is None else "firing",
                _stamp(pending), _stamp(firing), _stamp(group.notified), pd.NaT) for volume, (pending, firing) in group.series.items()]
        out += [(rule, instance, group.step, kind, None, None, pd.NaT, pd.NaT, pd.NaT, _stamp(time)) for time, kind in group.sent]
        state.update((group.save(),))
        due = group.next_due()
        if due is not None:
            state.setTimeoutTimestamp(max(due // 1000 + 1, watermark + 1))
        frame = pd.DataFrame(out, columns=[c.split()[0] for c in UPDATE.split(", ")])
        times = ["pending_since", "firing_since", "last_notified", "notice_time"]
        yield frame.astype(dict.fromkeys(times, "datetime64[us]"))
    return update


def stream_alerts(spark: SparkSession, evaluations: str, out_dir: str, first_delay_s: int = 10, repeat_hours: int = 24,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the evaluations (``rule``, ``instance``, ``volume``, ``eval_time``, ``active``) in a folder to its end.

    Files must not go back in time behind those of an earlier trigger.  Returns all updates so far: rows of kind
    ``state`` (see `alert_states`) and one per notice (``firing``, ``repeat`` or ``resolved``) at its ``notice_time``.
    """
    schema = spark.read.parquet(evaluations).schema
    stream = file_stream(spark, evaluations, schema, max_files_per_trigger)
    stream = stream.select("rule", "instance", "volume", "eval_time", F.coalesce("active", F.lit(False)).alias("on"))
    holds = {rule: int(_interval_seconds(hold)) * SECOND for rule, hold in RULE_HOLDS.items()}
    follow = follow_alerts(holds, first_delay_s * SECOND, repeat_hours * 3600 * SECOND)
    updates = stream.withWatermark("eval_time", "0 seconds").groupBy("rule", "instance").applyInPandasWithState(
        follow, UPDATE, "saved string", "append", GroupStateTimeout.EventTimeTimeout)
    path = os.path.join(out_dir, "alert_updates")
    (updates.writeStream.outputMode("append").format("parquet").option("path", path)
     .option("checkpointLocation", os.path.join(out_dir, "_checkpoint_alerts")).trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(UPDATE).parquet(path)


def alert_states(updates: DataFrame) -> DataFrame:
    """The newest state of every series."""
    columns = ["state", "pending_since", "firing_since", "last_notified"]
    return (updates.filter("kind = 'state'").groupBy("rule", "instance", "volume")
            .agg(F.max_by(F.struct(*columns), "step").alias("s")).select("rule", "instance", "volume", *[f"s.{c}" for c in columns]))
