"""Pairing login and logout events into played minutes.

Per role and day, events are ordered by time with a login before a logout at
the same time. Runs of equal actions collapse to one event (policy 1 keeps
the last login of a run and the first logout; policy 2 the first login and the
last logout), so the kept sequence alternates. A login pairs with the next kept
event (a logout) or with the midnight ending the day; a logout that opens the
day pairs with the midnight starting it.

So a role's minutes are the sum of its kept logouts, less that of its kept logins,
counted from midnight, and a whole day more if a login is its last event. Whether an event
is kept depends on one neighbour only: policy 1 asks a login for the next event and a
logout for the one before, policy 2 the other way round.

The order is only needed within a role's day, but one role (a bot, a load
test) may own a large share of a day's events. So the day is cut into
one-minute chunks, which spreads a hot role over many tasks. Each chunk is summed up in
one row with its first and last event, and the few rows of a day (at most 1440) then
settle the events whose neighbour lies in another chunk. Events are shuffled once,
and chunks once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.clean import nonempty

ROLE = ["game_code", "id", "sid", "rid"]
DAY_KEY = ROLE + ["day"]
CHUNK_KEY = DAY_KEY + ["chunk"]


DAY_MICROS, MINUTE_MICROS = 86_400_000_000, 60_000_000


def role_day_minutes(activity: DataFrame, policy: int = 1) -> DataFrame:
    """Minutes played per (role, day) from the login and logout rows given."""
    if policy not in (1, 2):
        raise ValueError("policy is 1 or 2")
    # Microseconds since the day's midnight; all events of a role-day share the day.
    micros = ((F.hour("log_date") * 3600 + F.minute("log_date") * 60 + F.extract(F.lit("SECOND"), "log_date")) * 1_000_000).cast("long")
    events = (
        activity.where(F.col("action").isin("login", "logout") & nonempty("id") & nonempty("sid") & nonempty("rid"))
        .select(*ROLE, F.to_date("log_date").alias("day"), micros.alias("at"), (F.col("action") == "logout").cast("int").alias("out"))
        .withColumn("chunk", F.floor(F.col("at") / MINUTE_MICROS).cast("int"))
        .repartition(*CHUNK_KEY).distinct()
    )
    ahead = 0 if policy == 1 else 1  # events of this action ask for the next one, the others for the one before

    def signed(out: Column, at: Column) -> Column:
        return F.when(out == 1, at).otherwise(-at)

    w = Window.partitionBy(*CHUNK_KEY).orderBy("at", "out")
    neighbour = F.when(F.col("out") == ahead, F.lead("out").over(w)).otherwise(F.lag("out").over(w))
    event = F.struct("at", "out")
    chunks = events.withColumn("neighbour", neighbour).groupBy(*CHUNK_KEY).agg(
        F.sum(F.when(F.col("neighbour") != F.col("out"), signed(F.col("out"), F.col("at"))).otherwise(0)).alias("inside"),
        F.min(event).alias("first"), F.max(event).alias("last"))

    day = Window.partitionBy(*DAY_KEY).orderBy("chunk")
    chunks = chunks.withColumn("before", F.lag("last.out").over(day)).withColumn("after", F.lead("first.out").over(day))
    first, last = F.col("first"), F.col("last")
    opens = (first["out"] != ahead) & ~F.col("before").eqNullSafe(first["out"])
    closes = (last["out"] == ahead) & ~F.col("after").eqNullSafe(last["out"])
    total = F.col("inside") + F.when(opens, signed(first["out"], first["at"])).otherwise(0) + F.when(
        closes, signed(last["out"], last["at"])).otherwise(0) + F.when(F.col("after").isNull() & (last["out"] == 0), DAY_MICROS).otherwise(0)
    return chunks.groupBy(*DAY_KEY).agg((F.sum(total) / F.lit(float(MINUTE_MICROS))).alias("minutes"))


def bands(edges, top: int = 100000):
    """[lo, hi) bands from 0 through the edges to ``top``, labelled 'lo' + 'x' + 'hi'."""
    points = [0, *edges, top]
    return [(points[i], points[i + 1], f"{points[i]}x{points[i + 1]}") for i in range(len(points) - 1)]


def band_of(value, edges, top: int = 100000):
    """Label of the [lo, hi) band holding a value; null outside 0..top."""
    expr = None
    for lo, hi, label in bands(edges, top):
        cond = (value >= F.lit(lo)) & (value < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
