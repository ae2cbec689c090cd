"""Customer segmentation by recency, frequency and monetary value (RFM), using MLlib's k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.columns import with_pushdown_barrier
from ledgerloom.plans.silver import contract_sales
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.scratch import materialize

_POINTS_PER_TASK = 500_000
_MIN_TASKS = 4


def segment_customers(
    contract_lines: DataFrame,
    settings: Settings = DEFAULTS,
    num_segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return `recency_days`, `contracts`, `valor_total` and `segment` per customer name.

    Only contracts with a positive value are included. Recency, log frequency and log monetary value are
    standardised so that they have equal weight. Segments are numbered from 0 by descending monetary value.
    """
    sales = with_pushdown_barrier(
        contract_sales(contract_lines, settings), "valor_total"
    )
    valid_sales = sales.filter(F.isnotnull("nome") & (F.col("valor_total") > 0))
    customers = materialize(
        valid_sales.groupBy(F.col("nome").alias("nome_cliente")).agg(
            F.datediff(F.lit(settings.actuals_through), F.max("data_pagamento")).alias(
                "recency_days"
            ),
            F.count("*").alias("contracts"),
            F.sum("valor_total").alias("valor_total"),
        ),
        "customers",
    )
    features = [F.col("recency_days"), F.log("contracts"), F.log("valor_total")]
    count, *stats = customers.agg(
        F.count("*"), *[F.array(F.avg(col), F.stddev_pop(col)) for col in features]
    ).first()
    if count == 0:
        return customers.withColumn("segment", F.lit(0))

    scaled = [
        (col - mean) / stddev if stddev > 1e-9 else F.lit(0.0)
        for col, (mean, stddev) in zip(features, stats)
    ]
    features_df = customers.withColumn("features", array_to_vector(F.array(*scaled)))

    # Seeded initialisation depends on row position within each partition, so partition and sort deterministically.
    num_partitions = max(_MIN_TASKS, math.ceil(count / _POINTS_PER_TASK))
    training_df = features_df.repartition(
        num_partitions, "nome_cliente"
    ).sortWithinPartitions("nome_cliente")
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.005, solver="row").fit(
        training_df
    )

    monetary_values = [float(centroid[-1]) for centroid in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(monetary_values)), key=lambda cluster: -monetary_values[cluster]
    )
    segment_ids = F.lit(
        [ranked_clusters.index(cluster) for cluster in range(len(monetary_values))]
    )
    return model.transform(features_df).select(
        *customers.columns, F.get(segment_ids, "prediction").alias("segment")
    )
