"""Deduplicate reviews and detect email conflicts and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, lower, nullif, sha2, struct, unhex

from tillhouse.functions.text import clean_phone
from tillhouse.model import REVIEWS
from tillhouse.operators.graph import connected_components
from tillhouse.operators.keys import find_duplicates
from tillhouse.operators.skew import salted_join
from tillhouse.sources.stores import Store
from tillhouse.workspace import pin


def find_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews that match a lower-id review on all other columns, with the lowest id as ``kept_review_id``.

    Review text is compared by SHA-256 digest, so long texts are compared in full without being shuffled.
    """
    key_columns = ["user_id", "product_id", "rating", "created_at"]
    hashed_df = pin(
        reviews.select(
            "review_id", *key_columns, unhex(sha2("review_text", 256)).alias("digest")
        )
    )
    duplicates = find_duplicates(hashed_df, struct(*key_columns, "digest"), "review_id")
    return duplicates.selectExpr(
        "review_id", "user_id", "product_id", "kept_id AS kept_review_id"
    )


def deduplicate_reviews(store: Store, target: Store) -> DataFrame:
    """Write the deduplicated reviews to ``target`` and return the removed duplicates."""
    store.require_apart_from(target)
    reviews = store.read(REVIEWS)
    duplicates = pin(find_duplicate_reviews(reviews))
    target.overwrite(
        REVIEWS, reviews.join(duplicates.select("review_id"), "review_id", "left_anti")
    )
    return duplicates


def find_email_conflicts(users: DataFrame) -> DataFrame:
    """Return users that a case-insensitive unique constraint on email would reject, with the user it would keep."""
    conflicts = find_duplicates(
        users.select("user_id", "email"), lower("email"), "user_id"
    )
    return conflicts.selectExpr(
        "user_id", "email", "kept_id AS kept_user_id", "group_size"
    )


def group_linked_accounts(users: DataFrame) -> DataFrame:
    """Group users who share an email or phone, directly or transitively, under the group's lowest user id.

    Users who share a contact are linked only to the lowest user id with that contact. A placeholder
    phone number shared by millions therefore adds one edge per user, not one per pair.
    """
    phone = nullif(clean_phone("phone"), lit(""))
    contacts = (
        users.select("user_id", lower("email").alias("email"), phone.alias("phone"))
        .unpivot("user_id", ["email", "phone"], "kind", "contact")
        .filter("contact IS NOT NULL")
    )
    edges = find_duplicates(contacts, struct("kind", "contact"), "user_id").select(
        "user_id", "kept_id"
    )
    non_root_users = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = non_root_users.groupBy("group_id").agg(
        expr("count(*) + 1 AS group_size")
    )
    root_users = group_sizes.withColumn("user_id", col("group_id"))
    linked_users = salted_join(
        non_root_users, group_sizes, ["group_id"], "user_id"
    ).unionByName(root_users)
    return (
        users.select("user_id")
        .join(linked_users, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
