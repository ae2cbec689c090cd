"""Category suggestions for expense names that match no rule.

The rules are the training set of a nearest-neighbour classifier over normalised names. Names are joined to
rules on a character trigram index, so a name is only compared with rules that share a trigram with it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import zero_if_null
from ledgerloom.functions.ratios import safe_ratio
from ledgerloom.functions.text import fold_name
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.scratch import materialize


def suggest_categories(
    expense_lines: DataFrame,
    rules: DataFrame,
    settings: Settings = DEFAULTS,
    min_similarity: float = 0.65,
) -> DataFrame:
    """Return one row per unmatched name: its count of monthly `expenses`, total `valor` and `suggested` category.

    The suggestion is the category of the most similar rule, with the similarity as `confidence`. A
    rule within edit distance 1 always matches and takes precedence. If no rule matches, the default
    category is used, with a confidence of 1 minus the nearest rule's similarity.
    """
    dated_amount = F.when(F.isnotnull("id_data"), F.col("valor"))
    unmatched = (
        expense_lines.filter(F.isnotnull("nome_despesa"))
        .groupBy("nome_despesa")
        .agg(
            F.count("id_data").alias("expenses"),
            zero_if_null(F.sum(dated_amount)).alias("valor"),
        )
        .join(rules, "nome_despesa", "anti")
    )
    names = materialize(
        unmatched.withColumn("name", fold_name("nome_despesa")), "unlisted-names"
    )

    similarity = zero_if_null("nearest.similarity")
    is_match = F.col("nearest.one_slip") | (similarity >= min_similarity)
    return (
        join_null_safe(
            names,
            _find_nearest_rules(names.select("name").distinct(), rules),
            ["name"],
            "left",
        )
        .withColumn(
            "suggested",
            F.when(is_match, F.col("nearest.categoria")).otherwise(
                settings.default_category
            ),
        )
        .withColumn(
            "confidence", F.when(is_match, similarity).otherwise(1 - similarity)
        )
        .drop("name", "nearest")
    )


def _trigrams(text_col: str) -> Column:
    padded = F.concat(F.lit("  "), text_col, F.lit("  "))
    starts = F.sequence(F.lit(1), F.length(text_col) + 2)
    return F.array_distinct(
        F.transform(starts, lambda start: F.substring(padded, start, 3))
    )


def _build_trigram_index(df: DataFrame, text_col: str) -> DataFrame:
    trigrams_df = df.withColumn("grams", _trigrams(text_col))
    return trigrams_df.select(
        *df.columns,
        F.size("grams").alias(f"{text_col}_grams"),
        F.explode("grams").alias("gram"),
    )


def _find_nearest_rules(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each name's nearest rule, using the higher of trigram (rewordings) and Levenshtein (typos) similarity."""
    normalised_rules = rules.select(
        fold_name("nome_despesa").alias("rule"), "categoria"
    ).distinct()
    edit_distance = F.levenshtein("name", "rule")
    similarity = F.greatest(
        safe_ratio(F.col("count") * 2, F.col("name_grams") + F.col("rule_grams")),
        1 - safe_ratio(edit_distance, F.greatest(F.length("name"), F.length("rule"))),
    )
    return (
        _build_trigram_index(names, "name")
        .join(_build_trigram_index(normalised_rules, "rule"), "gram")
        .groupBy("name", "name_grams", "rule", "rule_grams", "categoria")
        .count()
        .groupBy("name")
        .agg(
            F.max(
                F.struct(
                    (edit_distance <= 1).alias("one_slip"),
                    similarity.alias("similarity"),
                    "categoria",
                )
            )
        )
        .toDF("name", "nearest")
    )
