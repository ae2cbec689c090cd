"""Product type imputation from contract terms.

Products have typical instalment counts and prices, so the model is a histogram classifier: contracts are
bucketed by instalment count and log instalment amount, and each bucket predicts its most common product.
Buckets with too few examples fall back to a coarser grid. Training is one count per bucket and product,
and the result does not depend on row order or partitioning.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import py_date_to_key
from ledgerloom.operators.columns import with_pushdown_barrier
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.storage.scratch import materialize

_FEATURE_COLUMNS = ["num_parcelas", "price_step"]
_STEPS_PER_DOUBLING = 16
_BUCKET_WIDTHS = (1, 4, 16)
_MIN_EXAMPLES = 10


def impute_products(contract_lines: DataFrame, train_before: date) -> DataFrame:
    """Predict the product of every valid contract outside the training set.

    The training set is the contracts with a product that were paid before `train_before`. `subset` is
    'missing' for contracts without a product and 'holdout' for later labelled ones, used for evaluation.
    """
    price_step = F.floor(F.log2("valor_parcela") * _STEPS_PER_DOUBLING)
    is_training = F.isnotnull("tipo_produto") & (
        F.col("data_primeira_parcela") < py_date_to_key(train_before)
    )
    valid_df = (
        with_pushdown_barrier(contract_lines, "valor_parcela")
        .filter(
            F.isnotnull("data_primeira_parcela")
            & (F.col("num_parcelas") >= 1)
            & (F.col("valor_parcela") > 0)
        )
        .withColumns({"price_step": price_step, "is_example": is_training})
    )
    contracts = materialize(
        valid_df.select(
            "sheet_id", "row_pos", "tipo_produto", "is_example", *_FEATURE_COLUMNS
        ),
        "terms",
    )

    inference_df = contracts.filter(~F.col("is_example"))
    predictions = (
        inference_df.select(*_FEATURE_COLUMNS)
        .distinct()
        .withColumn("cell", F.explode(_contract_buckets()))
        .join(_most_common_product_by_bucket(contracts.filter("is_example")), "cell")
        .groupBy(*_FEATURE_COLUMNS)
        .agg(F.min_by("product", "cell.coarseness").alias("predicted"))
    )
    subset = F.when(F.isnull("tipo_produto"), "missing").otherwise("holdout")
    return join_null_safe(
        inference_df, predictions, _FEATURE_COLUMNS, "left"
    ).withColumn("subset", subset)


def _contract_buckets() -> Column:
    """Return a contract's buckets from fine to coarse: by count and price, by price only, then global."""
    wildcard = F.lit(0).cast("bigint")
    price_bins = [F.floor(F.col("price_step") / width) for width in _BUCKET_WIDTHS]
    grids = [
        *[(F.col("num_parcelas"), price) for price in price_bins],
        (wildcard, price_bins[-1]),
        (wildcard, wildcard),
    ]
    return F.array(
        *[
            F.struct(
                F.lit(coarseness).alias("coarseness"),
                count.alias("count"),
                price.alias("price"),
            )
            for coarseness, (count, price) in enumerate(grids)
        ]
    )


def _most_common_product_by_bucket(training_df: DataFrame) -> DataFrame:
    """Return the most common `product` for each bucket with enough examples, and for the global bucket."""
    is_global_bucket = F.col("cell.coarseness") == len(_BUCKET_WIDTHS) + 1
    return (
        training_df.groupBy(*_FEATURE_COLUMNS, "tipo_produto")
        .count()
        .withColumn("cell", F.explode(_contract_buckets()))
        .groupBy("cell", "tipo_produto")
        .agg(F.sum("count").alias("votes"))
        .groupBy("cell")
        .agg(
            F.min_by(
                "tipo_produto", F.struct(F.negative("votes"), "tipo_produto")
            ).alias("product"),
            F.sum("votes").alias("examples"),
        )
        .filter((F.col("examples") >= _MIN_EXAMPLES) | is_global_bucket)
    )
