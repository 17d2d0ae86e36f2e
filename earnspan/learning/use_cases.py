"""Predict a school's use case from the words in its name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.operators.joins import lookup_join
from earnspan.quality.rules import USE_CASES
from earnspan.sources.scratch import materialize

# Schools whose id has a SHA-256 digest that starts with one of these are held out for evaluation.
_HOLDOUT_HASH_DIGITS = ("0", "1", "2")
# Prior strength: at this many schools, a word's class counts and the priors have equal weight.
_PRIOR_SCHOOLS = 10
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def suggest_use_cases(schools: DataFrame) -> DataFrame:
    """Return each school's known use case, holdout flag and predicted use case.

    The model is naive Bayes over all words in the school name. It is stored as one row per word,
    so it scales to any vocabulary size, and smoothing limits the effect of rare words. A school
    with no informative words gets the most common use case.
    """
    unique_schools = materialize(_deduplicate_schools(schools), "schools")
    label = F.col("known_use_case")
    is_training = ~F.col("held_out") & label.isNotNull()
    class_counts = unique_schools.agg(
        *[F.count_if(is_training & (label == use_case)) + 1 for use_case in USE_CASES]
    ).first()
    priors = {
        use_case: count / sum(class_counts)
        for use_case, count in zip(USE_CASES, class_counts, strict=True)
    }

    distinct_words = F.array_distinct(
        F.regexp_extract_all(F.lower("name"), F.lit(_WORD_PATTERN), 0)
    )
    words = unique_schools.withColumn("word", F.explode_outer(distinct_words))
    smoothed_count = F.count("*") + _PRIOR_SCHOOLS
    log_lifts = [
        F.log((F.count_if(label == use_case) / prior + _PRIOR_SCHOOLS) / smoothed_count)
        .cast("decimal(18,9)")
        .alias(use_case)
        for use_case, prior in priors.items()
    ]
    word_weights = words.filter(is_training).groupBy("word").agg(*log_lifts)
    scores = F.array(
        *[
            F.coalesce(F.sum(use_case), F.lit(0)) + F.log(F.lit(prior))
            for use_case, prior in priors.items()
        ]
    )
    best_index = F.array_position(scores, F.array_max(scores)).cast("int") - 1
    return (
        lookup_join(words, word_weights, ["word"])
        .groupBy("school_id", "known_use_case", "held_out")
        .agg(F.lit(list(USE_CASES))[best_index].alias("predicted_use_case"))
    )


def _deduplicate_schools(schools: DataFrame) -> DataFrame:
    """Return one row per school id, with a known use case only if all rows agree on a valid one."""
    use_case = F.min("use_case")
    is_consistent = (use_case == F.max("use_case")) & (
        F.count("use_case") == F.count("*")
    )
    return (
        schools.filter(F.col("school_id").isNotNull())
        .groupBy("school_id")
        .agg(
            F.min("school_name").alias("name"),
            F.when(is_consistent & use_case.isin(*USE_CASES), use_case).alias(
                "known_use_case"
            ),
        )
        .withColumn(
            "held_out",
            F.sha2("school_id", 256).substr(1, 1).isin(*_HOLDOUT_HASH_DIGITS),
        )
    )
