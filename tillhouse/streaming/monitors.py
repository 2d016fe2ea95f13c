"""Streaming metrics over the message topics. Each job maintains its results in its ``table`` attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    last,
    lit,
    octet_length,
    window,
)

from tillhouse.functions.numbers import mean_rating
from tillhouse.model import COUNT, ID, INT, PRODUCTS, REVIEWS, TEXT, TIME, USERS, Table
from tillhouse.operators.keys import first_per_key
from tillhouse.sources.stores import Store
from tillhouse.sources.topics import ARRIVAL_ORDER, MESSAGE_KEY, Topics
from tillhouse.sources.upserts import DELETED, UpsertTable
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.messages import decode_messages, valid_messages
from tillhouse.streaming.offsets import SeenOffsets
from tillhouse.workspace import pin

TOPIC_HEALTH = Table.of(
    "topic_health",
    topic=TEXT,
    window_start=TIME,
    deliveries=COUNT,
    message_count=COUNT,
    invalid_messages=COUNT,
    payload_bytes=COUNT,
)
RATING_WINDOWS = Table.of(
    "rating_windows",
    window_start=TIME,
    category_id=ID,
    review_count=COUNT,
    average_rating="double",
    rating_sum=COUNT,
)
DAILY_REGISTRATIONS = Table.of(
    "daily_registrations",
    registration_day="date",
    loyalty_status=TEXT,
    new_users=COUNT,
    late_users=COUNT,
)
REVIEW_BURSTS = Table.of(
    "review_bursts",
    user_id=ID,
    first_at=TIME,
    last_at=TIME,
    review_count=COUNT,
    product_count=COUNT,
)

_FIRST_REGISTRATIONS = Table.of(
    "first_registrations",
    email=TEXT,
    received_at=TIME,
    msg_partition=INT,
    msg_offset=ID,
    registration_date=TIME,
    loyalty_status=TEXT,
)
_REVIEW_ACTIVITY = Table.of(
    "review_activity",
    user_id=ID,
    slot=TIME,
    product_id=ID,
    batch=ID,
    first_at=TIME,
    last_at=TIME,
    reviews=COUNT,
)


class TopicHealth(StreamJob):
    """Counts deliveries, distinct messages, invalid messages and bytes per topic and broker-time window."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics = Topics(),
        window_duration: str = "10 minutes",
    ) -> None:
        super().__init__(spark, folder)
        self.topics = topics
        self.span = window_duration
        self.seen = SeenOffsets(spark, self.folder)
        self.table = UpsertTable(
            spark, self.folder, TOPIC_HEALTH, ["topic", "window_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_messages(stream_df, self.topics).select(
            *MESSAGE_KEY,
            "received_at",
            "reason",
            octet_length("msg_value").alias("bytes"),
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        batch_df = batch_df.withColumn(
            "window_start", window("received_at", self.span)["start"]
        )
        deliveries_df = batch_df.selectExpr("topic", "window_start", "1", "0", "0", "0")
        messages_df = self.seen.new_messages(batch_df, version).selectExpr(
            "topic",
            "window_start",
            "0",
            "1",
            "int(reason IS NOT NULL)",
            "coalesce(bytes, 0)",
        )
        self.table.merge(
            self.table.plus(
                deliveries_df.union(messages_df).toDF(*TOPIC_HEALTH.columns), version
            ),
            version,
        )


class RatingWindows(StreamJob):
    """Computes review count and mean rating per category over ``days``-day event-time windows starting each midnight."""

    def __init__(
        self, store: Store, folder: str, topics: Topics = Topics(), days: int = 7
    ) -> None:
        super().__init__(store.spark, folder)
        self.store = store
        self.topics = topics
        self.days = days
        self.seen = SeenOffsets(self.spark, self.folder)
        self.table = UpsertTable(
            self.spark, self.folder, RATING_WINDOWS, ["window_start", "category_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        reviews_df = valid_messages(stream_df, REVIEWS, self.topics).filter(
            "created_at IS NOT NULL"
        )
        return reviews_df.select(
            *MESSAGE_KEY, "received_at", "product_id", "rating", "created_at"
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        reviews_df = self.seen.new_messages(batch_df, version)
        # Pre-aggregate by product and day to avoid join skew from hot products and to explode fewer rows.
        daily_df = reviews_df.groupBy(
            "product_id", expr("CAST(created_at AS date) AS day")
        ).agg(count("*").alias("review_count"), F.sum("rating").alias("rating_sum"))
        windows_df = (
            daily_df.join(
                self.store.look_up(PRODUCTS, batch_df).select(
                    "product_id", "category_id"
                ),
                "product_id",
            )
            .selectExpr("*", f"explode(sequence(0, {self.days - 1})) AS days_back")
            .selectExpr(
                f"CAST(day - days_back AS {TIME}) AS window_start",
                "category_id",
                "review_count",
                "rating_sum",
            )
        )
        totals_df = self.table.plus(windows_df, version)
        self.table.merge(
            totals_df.withColumn(
                "average_rating", mean_rating("rating_sum", "review_count")
            ),
            version,
        )


class DailyRegistrations(StreamJob):
    """Counts new users per registration day and loyalty tier, and how many reached the broker over 24 hours late.

    Only the first valid registration per email is counted, and emails already in the store at setup are
    excluded. If an earlier registration arrives out of order, it replaces the later one in the counts.
    """

    def __init__(self, store: Store, folder: str, topics: Topics = Topics()) -> None:
        super().__init__(store.spark, folder)
        self.store = store
        self.topics = topics
        self.firsts = UpsertTable(self.spark, self.folder, _FIRST_REGISTRATIONS)
        self.table = UpsertTable(
            self.spark,
            self.folder,
            DAILY_REGISTRATIONS,
            ["registration_day", "loyalty_status"],
        )

    def set_up(self) -> None:
        # Existing emails are seeded with null arrival columns. Nulls sort first, so no message can replace them.
        emails_df = self.store.read(USERS).select("email").distinct()
        self.firsts.seed(
            emails_df.withColumns(
                {field.name: lit(None) for field in _FIRST_REGISTRATIONS.value_fields}
            )
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return valid_messages(stream_df, USERS, self.topics).select(
            _FIRST_REGISTRATIONS.columns
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        earliest_df = first_per_key(batch_df, ["email"], ARRIVAL_ORDER)
        self.firsts.merge_best(
            earliest_df, version, f"struct({', '.join(ARRIVAL_ORDER)})", highest=False
        )
        changes_df = self.firsts.difference(version).selectExpr(
            "CAST(registration_date AS date) AS registration_day",
            "loyalty_status",
            "sign AS new_users",
            "IF(received_at > registration_date + INTERVAL '24' HOUR, sign, 0) AS late_users",
        )
        self.table.merge(
            self.table.plus(changes_df, version).withColumn(
                DELETED, expr("new_users = 0")
            ),
            version,
        )


class ReviewBursts(StreamJob):
    """Detects user sessions with ``at_least`` or more reviews, each within ``gap_minutes`` of the previous one.

    Spark's built-in session window emits a session only after a watermark closes it, and cannot count
    distinct products. Instead, activity is aggregated per user into time slots of ``gap_minutes``. A slot
    never spans two sessions, so sessionization can run over a user's slots, whose number is bounded by
    elapsed time, rather than over individual messages. A late message can merge two sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics = Topics(),
        gap_minutes: int = 10,
        at_least: int = 5,
    ) -> None:
        super().__init__(spark, folder)
        self.topics = topics
        self.gap_minutes = gap_minutes
        self.at_least = at_least
        self.seen = SeenOffsets(spark, self.folder)
        self.activity = UpsertTable(
            spark,
            self.folder,
            _REVIEW_ACTIVITY,
            ["user_id", "slot", "product_id", "batch"],
        )
        self.table = UpsertTable(
            spark, self.folder, REVIEW_BURSTS, ["user_id", "first_at"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        reviews_df = valid_messages(stream_df, REVIEWS, self.topics)
        return reviews_df.select(*MESSAGE_KEY, "received_at", "user_id", "product_id")

    def process(self, batch_df: DataFrame, version: int) -> None:
        batch_df = pin(self.seen.new_messages(batch_df, version))
        slot = window("received_at", f"{self.gap_minutes} minutes")["start"].alias(
            "slot"
        )
        new_activity_df = batch_df.groupBy("user_id", slot, "product_id").agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("reviews"),
        )
        self.activity.merge(new_activity_df.withColumn("batch", lit(version)), version)

        users_df = pin(batch_df.select("user_id").distinct())
        activity_df = self.activity.read(only=users_df)
        existing_df = self.table.read(before=version, only=users_df)
        if version > 1:
            activity_df = activity_df.filter(
                col("last_at") >= pin(self._horizon(batch_df, existing_df)).scalar()
            )
        bursts_df = pin(
            activity_df.join(
                pin(self._burst_slots(activity_df, version)), ["user_id", "slot"]
            )
            .groupBy("user_id", "session_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("reviews").alias("review_count"),
                count_distinct("product_id").alias("product_count"),
            )
            .drop("session_no")
        )
        self.table.merge(self._replacing_absorbed(bursts_df, existing_df), version)

    def _horizon(self, batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return a single row with a lower bound on the start time of any session affected by the batch.

        Sessions below the burst threshold span fewer than ``at_least`` gaps; all others are in ``existing_df``.
        """
        lookback_df = batch_df.selectExpr(
            f"min(received_at) - INTERVAL '{self.at_least * self.gap_minutes}' MINUTE AS first_at"
        )
        overlapping_df = existing_df.filter(
            col("last_at") >= lookback_df.scalar()
        ).select("first_at")
        return lookback_df.union(overlapping_df).agg(F.min("first_at").alias("horizon"))

    def _burst_slots(self, activity_df: DataFrame, version: int) -> DataFrame:
        """Return the slots and ``session_no`` of sessions that this batch updated and that meet the burst threshold."""
        slots_df = activity_df.groupBy("user_id", "slot").agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("reviews").alias("reviews"),
            F.max("batch").alias("batch"),
        )
        user_window = Window.partitionBy("user_id").orderBy("slot")
        session_window = Window.partitionBy("user_id", "session_no")
        session_expiry = lag("last_at").over(user_window) + expr(
            f"INTERVAL '{self.gap_minutes}' MINUTE"
        )
        is_updated_burst = (F.sum("reviews").over(session_window) >= self.at_least) & (
            F.max("batch").over(session_window) == version
        )
        return (
            slots_df.withColumn("breaks", col("first_at") > session_expiry)
            .withColumn("session_no", count_if("breaks").over(user_window))
            .withColumn("wanted", is_updated_burst)
            .filter("wanted")
            .select("user_id", "slot", "session_no")
        )

    @staticmethod
    def _replacing_absorbed(bursts_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the new bursts, plus tombstones for existing bursts now contained in one that starts earlier."""
        combined_df = bursts_df.withColumn(DELETED, lit(False)).unionByName(
            existing_df.withColumn(DELETED, lit(True))
        )
        user_window = Window.partitionBy("user_id").orderBy("first_at", DELETED)
        latest_burst = last(
            expr(f"IF({DELETED}, NULL, struct(first_at, last_at))"), ignorenulls=True
        ).over(user_window)
        is_contained = "first_at > newest.first_at AND first_at <= newest.last_at"
        return combined_df.withColumn("newest", latest_burst).filter(
            f"NOT {DELETED} OR {is_contained}"
        )
