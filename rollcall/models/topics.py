"""Cluster groups by their topics, and suggest topics from group and event names."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_repeat,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    from_json,
    isnotnull,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rollcall.operators.joins import lookup_join, tiled_join, with_totals
from rollcall.operators.ordered import aggregate_preceding, slice_evenly, top_per_key
from rollcall.plans.interests import topic_sets
from rollcall.sources import tables
from rollcall.storage import materialize

FOLDS = 5
# Smoothing pseudocount of groups that use a word without listing the topic; shrinks the scores of rare words.
DOUBT = 3
# Sentinel token added to every group to capture each topic's overall popularity.
_ANY_WORD = ""


def build_topic_vectors(group_topics: DataFrame) -> DataFrame:
    """Return each group's ``topic_count`` and a sparse unit-norm ``features`` vector with one dimension per topic."""
    topics = slice_evenly(group_topics.select("urlkey").distinct(), [], ["urlkey"])
    topic_index = aggregate_preceding(
        topics, [], ["urlkey"], F.sum, lit(1), "coordinate"
    ).fillna({"coordinate": 0})
    groups = (
        lookup_join(group_topics, topic_index, ["urlkey"])
        .groupBy("group_id")
        .agg(
            count("*").cast("int").alias("topic_count"),
            sort_array(collect_list("coordinate")).alias("indices"),
        )
    )
    # No built-in function creates a sparse vector, but from_json can parse its serialized form (type 0 is sparse).
    values = array_repeat(1 / sqrt("topic_count"), col("topic_count"))
    udt_struct = struct(
        lit(0).alias("type"),
        lit(topics.count()).alias("size"),
        "indices",
        values.alias("values"),
    )
    parsed = from_json(
        to_json(struct(udt_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )
    return groups.select("group_id", "topic_count", parsed["vector"].alias("features"))


def categorize_groups(
    details: DataFrame, max_clusters: int = 20, seed: int = 0
) -> DataFrame:
    """Run k-means on unit-norm topic vectors, returning one row per group with at least one topic."""
    vectors = materialize(build_topic_vectors(materialize(topic_sets(details))))

    # K-means fails if k exceeds the number of distinct vectors.
    n_clusters = (
        vectors.select(F.hash("features")).distinct().limit(max_clusters).count()
    )
    if n_clusters < 2:
        return vectors.select("group_id", "topic_count", lit(0).alias("cluster"))
    model = KMeans(k=n_clusters, seed=seed, maxIter=50, predictionCol="cluster").fit(
        vectors
    )
    return model.transform(vectors).drop("features")


def cluster_groups_by_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster groups into up to twenty categories based on the topics they list."""
    return categorize_groups(tables.rsvp_details(spark, data_dir))


def suggest_topics(
    details: DataFrame, top_k: int = 3, topics_per_word: int = 20
) -> DataFrame:
    """Suggest ``top_k`` topics for each group from the words in its group and event names.

    A word-topic score is the smoothed fraction of groups using the word that list the topic; the model keeps
    each word's ``topics_per_word`` highest scores. Scores are squared and summed per group, so informative words
    outweigh common ones. Each word is weighted by the fraction of the group's rows containing it, so a one-off
    name has little effect. Groups are hashed into folds, and each fold is scored using only the other folds.
    ``listed`` indicates whether the group already has the topic.
    """
    group_topics = materialize(topic_sets(details))
    words = materialize(
        _extract_name_words(details).withColumn(
            "fold", pmod(xxhash64("group_id"), lit(FOLDS))
        )
    )
    sort_order = [desc(F.round("strength", 9)), "urlkey"]
    word_topic_scores = _compute_word_topic_scores(words, group_topics)
    top_word_topics = top_per_key(
        word_topic_scores, ["fold", "word"], sort_order, max(top_k, topics_per_word)
    )
    group_topic_scores = (
        lookup_join(words, top_word_topics, ["fold", "word"])
        .groupBy("group_id", "urlkey")
        .agg(F.sum(col("weight") * F.pow("strength", 2)).alias("strength"))
    )
    return (
        top_per_key(group_topic_scores, ["group_id"], sort_order, top_k)
        .join(
            group_topics.withColumn("listed", lit(True)), ["group_id", "urlkey"], "left"
        )
        .select("group_id", "rank", "urlkey", isnotnull("listed").alias("listed"))
    )


def _extract_name_words(details: DataFrame) -> DataFrame:
    """Tokenize group and event names; a word's ``weight`` is the fraction of the group's rows containing it."""
    names = (
        details.filter("group_id IS NOT NULL")
        .groupBy("group_id", "group_name", "event_name")
        .count()
    )
    tokens = regexp_extract_all(
        lower(concat_ws(" ", "group_name", "event_name")), lit(r"[\p{L}\p{M}]+"), 0
    )
    word_counts = materialize(
        names.withColumn(
            "word", explode(array_append(array_distinct(tokens), _ANY_WORD))
        )
        .groupBy("group_id", "word")
        .agg(F.sum("count").alias("uses"))
    )
    return with_totals(word_counts, ["group_id"], most=F.max("uses")).selectExpr(
        "group_id", "word", "uses / most AS weight"
    )


def _compute_word_topic_scores(words: DataFrame, group_topics: DataFrame) -> DataFrame:
    """Compute, per fold, word and topic, the weighted out-of-fold fraction of the word's groups listing the topic."""

    def sum_out_of_fold_weights() -> Column:
        return array(
            *(
                F.sum(when(col("fold") != fold, col("weight")).otherwise(0))
                for fold in range(FOLDS)
            )
        )

    tagged_group_words = words.join(
        group_topics.select("group_id").distinct(), "group_id", "left_semi"
    )
    word_totals = tagged_group_words.groupBy("word").agg(
        sum_out_of_fold_weights().alias("uses")
    )
    word_topic_pairs = tiled_join(words, group_topics, ["group_id"])
    cooccurrences = word_topic_pairs.groupBy("word", "urlkey").agg(
        sum_out_of_fold_weights().alias("together")
    )
    return (
        lookup_join(cooccurrences, word_totals, ["word"])
        .select(
            "word", "urlkey", "uses", posexplode("together").alias("fold", "groups")
        )
        .filter((col("groups") > 0) | (col("word") == _ANY_WORD))
        .select(
            "fold",
            "word",
            "urlkey",
            (col("groups") / (col("uses")[col("fold")] + DOUBT)).alias("strength"),
        )
    )


def suggest_group_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three topics per group from its group and event names, to help organisers tag it."""
    return suggest_topics(tables.rsvp_details(spark, data_dir))
