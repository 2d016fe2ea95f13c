"""Bag-of-words models for reviews and product descriptions. Input text is never truncated."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    when,
)

from tillhouse.functions.numbers import round_estimate
from tillhouse.functions.text import words
from tillhouse.operators.keys import first_per_key
from tillhouse.workspace import pin

# Number of hashed features. Keeps the model size independent of the vocabulary size.
NUM_WORD_FEATURES = 1 << 18

# Pseudocount added to each word's document frequency to down-weight votes from rare words.
RARE_WORD_SMOOTHING = 3


def score_negativity(train_df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``negative_score`` to reviews using naive Bayes on ``review_text`` with the boolean label ``negative``."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_WORD_FEATURES
    )

    def featurize(df: DataFrame) -> DataFrame:
        return hashing_tf.transform(df.withColumn("words", words("review_text")))

    total_count, negative_count = train_df.selectExpr(
        "count(*)", "count_if(negative)"
    ).first()
    if negative_count in (0, total_count):
        return reviews.withColumn(
            "negative_score", lit((negative_count + 1) / (total_count + 2))
        )
    # Balance the classes so that unseen words do not favour either one.
    class_weight = (
        when(col("negative"), total_count / negative_count).otherwise(
            total_count / (total_count - negative_count)
        )
        / 2
    )
    examples = featurize(train_df).select(
        "features",
        col("negative").cast("double").alias("label"),
        class_weight.alias("weight"),
    )
    scored = (
        NaiveBayes(weightCol="weight", smoothing=5.0)
        .fit(examples)
        .transform(featurize(reviews))
    )
    # Reweight the probabilities by the actual class counts to restore the class prior.
    positive_prob, negative_prob = (
        vector_to_array("probability")[label] for label in (0, 1)
    )
    score = (
        negative_prob
        * negative_count
        / (
            negative_prob * negative_count
            + positive_prob * (total_count - negative_count)
        )
    )
    return scored.select(
        *reviews.columns, round_estimate(score).alias("negative_score")
    )


def suggest_categories(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``suggested_category_id`` to products by a weighted vote of the words in their name and description.

    A word's vote for a category is the squared excess of the category's share of products containing that
    word over its share of all products, so common words do not favour large categories.
    There is no minimum vote weight, and products with no votes fall back to the largest category.
    The model is a DataFrame, so neither the vocabulary nor the categories have to fit on one machine.
    """

    def explode_words(df: DataFrame, key_column: str) -> DataFrame:
        return df.select(
            key_column,
            explode(words(concat_ws(" ", "name", "description"))).alias("word"),
        )

    word_counts = pin(
        explode_words(train_df, "category_id")
        .groupBy("word", "category_id")
        .agg(count("*").alias("here"))
    )
    category_sizes = pin(train_df.groupBy("category_id").agg(count("*").alias("size")))
    expected_count = (
        col("anywhere") * col("size") / category_sizes.agg(F.sum("size")).scalar()
    )
    model = pin(
        word_counts.join(
            word_counts.groupBy("word").agg(
                F.sum("here").cast("double").alias("anywhere")
            ),
            "word",
        )
        .join(category_sizes, "category_id")
        .withColumn(
            "gain",
            (col("here") - expected_count) / (col("anywhere") + RARE_WORD_SMOOTHING),
        )
        .filter("gain > 0")
        # Integer votes make the sum order-independent, so identical texts always get the same suggestion.
        .selectExpr(
            "word", "category_id AS candidate", "ceil(1e9 * gain * gain) AS vote"
        )
    )

    grouped_votes = (
        explode_words(products, "product_id")
        .join(model, "word")
        .groupBy("product_id", "candidate")
    )
    top_candidates = first_per_key(
        grouped_votes.agg(F.sum("vote").alias("votes")),
        ["product_id"],
        [desc("votes"), "candidate"],
    )
    largest_category = category_sizes.agg(
        expr("min_by(category_id, struct(-size, category_id))")
    )
    return products.join(top_candidates, "product_id", "left").select(
        *products.columns,
        coalesce("candidate", largest_category.scalar()).alias("suggested_category_id"),
    )
