"""Stream operators as DataFrame steps over micro-batches, with a carried table.

Each micro-batch is joined with a small table that the one before it left (what can still
change), and leaves rows that are final plus the next such table. All steps are ordinary
DataFrame operations, so no key's rows are gathered in one Python frame. Outputs and carried
tables are written per batch id and replaced on replay, which makes restarts exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators.aggregates import running_word_count, word_count, word_occurrences
from eventlens.operators.alerts import jump_alert
from eventlens.operators.lateness import kept_after_window_close, kept_on_time, window_end
from eventlens.operators.ordered import plan_chunks
from eventlens.operators.patterns import in_seconds, login_cutoff, login_pairs, rising_sequence
from eventlens.operators.windows import ranked_window_minimum, session_totals, with_rank, with_session_start
from eventlens.streaming.lateness import audit_batch
from eventlens.streaming.runner import batch_path, run_batches, write_batch

# fold(batch, carried) -> (emitted rows, next carried table); nothing is carried into the first batch.
Fold = Callable[[DataFrame, "DataFrame | None"], tuple[DataFrame, DataFrame]]
# fold(batch, carried, before, watermark): also the watermarks before and after the batch, in epoch
# seconds (None before the first event time). The next carried table may be given as a function of the
# emitted rows, which then reads them as written instead of computing them again.
EventTimeFold = Callable[[DataFrame, "DataFrame | None", "float | None", "float | None"],
                         tuple[DataFrame, "DataFrame | Callable[[DataFrame], DataFrame]"]]
Pick = Callable[[DataFrame], DataFrame]


def run_folded(stream: DataFrame, fold: Fold, folder: str) -> tuple[DataFrame, DataFrame]:
    """Run ``stream`` to the end of its input; returns all emitted rows and the last carried table."""
    return _run(stream, lambda batch, batch_id, carried, before, highest: fold(batch, carried), folder)[:2]


def run_event_time(stream: DataFrame, fold: EventTimeFold, folder: str,
                   delay: float) -> tuple[DataFrame, DataFrame, float | None]:
    """As ``run_folded``, for folds that depend on a watermark of ``delay`` seconds; also returns the
    last watermark.

    Rows reach ``fold`` with ``watermark`` (the one in force at their arrival, in seq order) and
    ``is_late``. Rows without an event time are left out. The rows of a micro-batch are put in seq
    order and written with their watermark once, however often ``fold`` reads them.
    """
    arrived_dir = f"{folder}/_arrived"

    def watermark(highest: int | None) -> float | None:
        return None if highest is None else highest / 1_000_000 - delay

    def step(batch, batch_id, carried, before, highest):
        write_batch(audit_batch(batch, before, delay), arrived_dir, batch_id)
        batch.unpersist()
        arrived = batch.sparkSession.read.parquet(batch_path(arrived_dir, batch_id))
        return fold(arrived, carried, watermark(before), watermark(highest))

    emitted, left, highest = _run(stream.filter(F.col("event_time").isNotNull()), step, folder,
                                  F.max("event_time"))
    return emitted, left, watermark(highest)


def _run(stream: DataFrame, step, folder: str, highest=None) -> tuple[DataFrame, DataFrame, int | None]:
    emitted_dir, carried_dir, progress_dir = f"{folder}/emitted", f"{folder}/_carried", f"{folder}/_progress"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        carried = before = now = None
        if batch_id > 0:
            carried = session.read.parquet(batch_path(carried_dir, batch_id - 1))
            before = session.read.parquet(batch_path(progress_dir, batch_id - 1)).first()["highest"]
        batch = batch.persist()
        if highest is not None:
            now = batch.agg(F.unix_micros(highest)).first()[0]
            now = max((h for h in (now, before) if h is not None), default=None)
        emitted, left = step(batch, batch_id, carried, before, now)
        write_batch(emitted, emitted_dir, batch_id)
        if callable(left):
            left = left(session.read.parquet(batch_path(emitted_dir, batch_id)))
        write_batch(left, carried_dir, batch_id)
        write_batch(session.createDataFrame([(now,)], "highest bigint"), progress_dir, batch_id)
        batch.unpersist()

    run_batches(stream, handle, f"{folder}/checkpoint")
    spark = stream.sparkSession
    last = spark.read.parquet(progress_dir).orderBy(F.desc("batch")).first()
    return (spark.read.parquet(emitted_dir).drop("batch"),
            spark.read.parquet(batch_path(carried_dir, last["batch"])), last["highest"])


# Carried readings take arrival numbers from here on, before every reading of the input.
BEFORE_ALL = -(1 << 62)


def recalling_fold(operate: Pick, picks: Sequence[Pick]) -> Fold:
    """Run an arrival-order operator on each batch after a few readings per sensor from earlier ones.

    ``picks`` choose the readings that stand for all earlier ones: the last of each sensor for
    alerts on neighbours, the lowest for a running minimum.
    """

    def fold(batch, carried):
        rows = batch.select("seq", "sensor_id", "timestamp", "temperature")
        if carried is not None:
            rows = rows.unionByName(carried)
        left = None
        for i, pick in enumerate(picks):
            part = pick(rows).select(F.lit(BEFORE_ALL + i).alias("seq"), "sensor_id", "_r.timestamp",
                                     "_r.temperature")
            left = part if left is None else left.unionByName(part)
        return operate(rows).filter(F.col("seq") >= BEFORE_ALL + len(picks)), left

    return fold


def first_reading(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sensor_id").agg(F.min(F.struct("seq", "timestamp", "temperature")).alias("_r"))


def last_reading(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sensor_id").agg(F.max(F.struct("seq", "timestamp", "temperature")).alias("_r"))


def lowest_reading(rows: DataFrame) -> DataFrame:
    """The reading with the lowest temperature of each sensor, the earliest of equals."""
    return rows.groupBy("sensor_id").agg(F.min(F.struct("temperature", "seq", "timestamp")).alias("_r"))


def count_window_fold(size: int, slide: int) -> Fold:
    """Count-window minima, each when its last row arrives; carried: each sensor's last ``size - 1``
    readings (at least one) with their ranks."""

    def fold(batch, carried):
        rows = batch.select("seq", "sensor_id", "temperature")
        ranked = with_rank(rows, plan_chunks(rows, "seq"))
        if carried is not None:
            seen = carried.groupBy("sensor_id").agg(F.max("_rank").alias("_seen"))
            ranked = ranked.join(seen, "sensor_id", "left").withColumn(
                "_rank", F.col("_rank") + F.coalesce("_seen", F.lit(0))).drop("_seen").unionByName(carried)
        last = ranked.groupBy("sensor_id").agg(F.max("_rank").alias("_last"))
        left = ranked.join(last, "sensor_id").filter(F.col("_rank") > F.col("_last") - max(size - 1, 1)).select(
            F.lit(BEFORE_ALL).alias("seq"), "sensor_id", "temperature", "_rank")
        return ranked_window_minimum(ranked, size, slide).filter(F.col("last_seq") > BEFORE_ALL), left

    return fold


def message_jump_fold(order: Sequence[str]) -> Fold:
    """Jump alerts on messages in ``order``, whose first column is a number; carried: each sensor's
    last message."""

    def fold(batch, carried):
        rows = batch if carried is None else batch.unionByName(carried)
        last = rows.groupBy("sensor_id").agg(F.max(F.struct(*order, "temperature")).alias("_r"))
        left = last.select("sensor_id", "_r.*").withColumn(order[0], F.lit(BEFORE_ALL))
        found = jump_alert(rows, plan_chunks(rows, order[0]), order=order)
        return found.filter(F.col(order[0]) > BEFORE_ALL), left

    return fold


def word_count_fold(lines: DataFrame, carried: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Running counts of words over arriving lines; carried: each word's count so far."""
    counts = running_word_count(lines, plan_chunks(word_occurrences(lines), "seq"))
    totals = word_count(lines)
    if carried is not None:
        earlier = carried.select("word", F.col("count").alias("_earlier"))
        counts = counts.join(earlier, "word", "left").select(
            "seq", "pos", "word", (F.col("count") + F.coalesce("_earlier", F.lit(0))).alias("count"))
        totals = totals.unionByName(carried).groupBy("word").agg(F.sum("count").alias("count"))
    return counts, totals


def silence_fold(timeout: int, key: str = "sensor_id") -> EventTimeFold:
    """Silences longer than ``timeout`` seconds, emitted when the watermark has passed the timeout.

    A later on-time row is never behind the watermark, so once that is past ``time + timeout``
    nothing can end the silence in time. Carried: the times of a key that the watermark has not
    reached, and the one from which a silence may still begin.
    """

    def fold(batch, carried, before, watermark):
        times = batch.filter(~F.col("is_late")).select(key, F.unix_seconds("event_time").alias("last"))
        if carried is not None:
            times = times.unionByName(carried.select(key, "last"))
        following = F.lead("last").over(Window.partitionBy(key).orderBy("last"))
        gaps = times.distinct().withColumn("following", following)
        silent = F.col("following").isNull() | (F.col("following") - F.col("last") > timeout)
        passed = F.col("last") + timeout < F.lit(watermark)
        return (gaps.filter(silent & passed).select(key, "last"),
                gaps.filter((F.col("last") >= F.lit(watermark)) | (silent & ~passed)))

    return fold


def correction_fold(size: int, lateness: int, key: str = "sensor_id", value: str = "temperature") -> EventTimeFold:
    """Count, lowest and highest value per key and ``size``-second window, and their corrections.

    A window is emitted when it closes, over the rows that arrived before. Each later row whose
    watermark is less than ``lateness`` seconds past the window's end emits it again with itself
    included. Carried: totals of the windows that can still be corrected.
    """
    keys = [key, "start"]
    totals = [F.sum("cnt").alias("cnt"), F.min("low").alias("low"), F.max("high").alias("high"),
              F.max("revisions").alias("revisions")]

    def fold(batch, carried, before, watermark):
        second = F.unix_seconds("event_time")
        end = F.col("start") + size
        wm = F.unix_micros("watermark") / 1_000_000
        rows = batch.withColumn("start", second - F.pmod(second, F.lit(size))).select(
            *keys, "seq", F.col(value).alias("low"), F.col(value).alias("high"),
            F.lit(1).cast("bigint").alias("cnt"), F.lit(0).cast("bigint").alias("revisions"),
            F.coalesce(end > wm, F.lit(True)).alias("on_time"), (wm < end + lateness).alias("corrects"))
        known = rows.filter("on_time").select(*keys, "cnt", "low", "high", "revisions")
        if carried is not None:
            known = known.unionByName(carried)
        known = known.groupBy(*keys).agg(*totals)
        closing = (F.col("revisions") == 0) & (end <= F.lit(watermark))
        closed = known.filter(closing).select(
            *keys, F.lit(0).cast("bigint").alias("revision"), F.lit(None).cast("bigint").alias("late_seq"),
            "cnt", "low", "high")
        known = known.withColumn("revisions", F.when(closing, 1).otherwise(F.col("revisions")).cast("bigint"))

        so_far = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        late = rows.filter(~F.col("on_time") & F.col("corrects")).select(
            *keys, "seq", F.count(F.lit(1)).over(so_far).alias("n"),
            F.min("low").over(so_far).alias("l"), F.max("high").over(so_far).alias("h"))
        late = late.join(known, keys, "left").select(
            *keys, (F.coalesce("revisions", F.lit(0)) + F.col("n") - 1).alias("revision"),
            F.col("seq").alias("late_seq"), (F.coalesce("cnt", F.lit(0)) + F.col("n")).alias("cnt"),
            F.least("low", "l").alias("low"), F.greatest("high", "h").alias("high"))
        corrected = late.groupBy(*keys).agg(
            F.max("cnt").alias("cnt"), F.min("low").alias("low"), F.max("high").alias("high"),
            (F.max("revision") + 1).alias("revisions"))
        # A corrected window's totals already hold what was known of it, so the larger count wins.
        left = known.unionByName(corrected).groupBy(*keys).agg(
            F.max("cnt").alias("cnt"), F.min("low").alias("low"), F.max("high").alias("high"),
            F.max("revisions").alias("revisions"))
        return closed.unionByName(late), left.filter(end + lateness > F.lit(watermark))

    return fold


def window_fold(size: float, aggregate: Pick, compact: Pick = lambda rows: rows) -> EventTimeFold:
    """Aggregate tumbling windows of ``size`` seconds, each once, when the watermark reaches its end.

    Carried: the rows of open windows. ``compact`` may shrink them to what ``aggregate`` needs.
    """

    def fold(batch, carried, before, watermark):
        rows = compact(kept_after_window_close(batch, size).drop("watermark", "is_late"))
        if carried is not None:
            rows = compact(rows.unionByName(carried))
        closed = F.unix_micros(window_end(F.col("event_time"), size)) / 1_000_000 <= F.lit(watermark)
        return aggregate(rows.filter(closed)), rows.filter(~closed)

    return fold


def _on_time(batch: DataFrame, carried: DataFrame | None) -> DataFrame:
    rows = kept_on_time(batch).drop("watermark", "is_late")
    return rows if carried is None else rows.unionByName(carried)


def session_fold(gap: float, aggs: Sequence[Column], keys: Sequence[str] = ("sensor_id",)) -> EventTimeFold:
    """Aggregate sessions, each once, when no later row can join it: an on-time row is never behind
    the watermark. Carried: the rows of sessions that may still grow."""

    def fold(batch, carried, before, watermark):
        rows = _on_time(batch, carried)
        named = with_session_start(rows, keys, gap, chunking=plan_chunks(rows, "timestamp"))
        sessions = session_totals(named, keys, gap, aggs=aggs)

        def growing(over: DataFrame) -> DataFrame:
            # Sessions of a key end in order, so those that may still grow come after all that are over.
            ends = over.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max("window_end").alias("_over"))
            after = rows.join(ends, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
            return after.filter(F.col("_over").isNull() | (F.col("event_time") > F.col("_over"))).select(rows.columns)

        return sessions.filter(F.unix_micros("window_end") / 1_000_000 < F.lit(watermark)), growing

    return fold


def rising_fold(within: int) -> EventTimeFold:
    """Rising triples across all sensors, each once, when the watermark has passed its last reading.
    Carried: the readings from ``within`` seconds before the watermark on."""

    def fold(batch, carried, before, watermark):
        rows = _on_time(batch, carried)
        found = rising_sequence(rows, plan_chunks(rows, "timestamp"), within)
        new = F.col("timestamp") < F.lit(watermark)
        if before is not None:
            new = new & (F.col("timestamp") >= before)
        return found.filter(new), rows.filter(F.col("timestamp") >= F.lit(watermark) - within)

    return fold


def repeat_login_fold(as_of: str) -> EventTimeFold:
    """Repeat logins, each pair once, when the watermark has passed its second login. Carried: the
    logins the watermark has not passed and each user's last one before it."""

    def fold(batch, carried, before, watermark):
        rows = _on_time(batch, carried).filter(F.col("event_time") > login_cutoff(as_of))
        following = F.unix_micros("next_event") / 1_000_000
        new = following < F.lit(watermark)
        if before is not None:
            new = new & (following >= before)
        passed = F.unix_micros("event_time") / 1_000_000 < F.lit(watermark)
        last = rows.filter(passed).groupBy("id").agg(
            F.max(F.struct("event_time", "seq", *[c for c in rows.columns if c not in ("id", "event_time", "seq")])).alias("_r"))
        left = rows.filter(~passed).unionByName(last.select("id", "_r.*"))
        return in_seconds(login_pairs(rows, as_of).filter(new)), left

    return fold
