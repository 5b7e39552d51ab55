"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_distinct, lit, unix_date

from starloom.functions.decimals import money_sum_or_zero
from starloom.model import DATE
from starloom.models.training import MAX_ITERATIONS, report_convergence
from starloom.reporting import report
from starloom.runtime import create_metrics_df, pin_with_metrics
from starloom.sources.warehouse import Table, Warehouse
from starloom.star.schema import Star

CLUSTER_CENTRES = Table("marts", "customer_cluster_centres")

NUM_CLUSTERS = 5
SEED = 7

# Log transforms keep a few high-spending outliers from forming their own clusters.
VALUE_FEATURES = {
    "recency_days": "double(recency_days)",
    "log_orders": "log1p(order_count)",
    "log_revenue": "log1p(greatest(revenue, 0))",
}


def compute_customer_rfm(star: Star) -> DataFrame:
    """Compute RFM per customer key, with recency in days before the latest order date overall."""
    facts = star.join({DATE: ["full_date"]}).filter("customer_sk IS NOT NULL")
    customers, latest = pin_with_metrics(
        facts.groupBy("customer_sk").agg(
            unix_date(F.max("full_date")).alias("last_day"),
            count_distinct("order_id").alias("order_count"),
            money_sum_or_zero("sales").alias("revenue"),
        ),
        day=F.expr("coalesce(max(last_day), 0)"),
    )
    recency = f"{latest['day']} - last_day AS recency_days"
    return customers.selectExpr("customer_sk", recency, "order_count", "revenue")


def _compute_scaling_stats(customers: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each feature's mean and standard deviation (exactly 0 for a constant feature)."""
    stats = customers.selectExpr(
        *(
            f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
            for expr in VALUE_FEATURES.values()
        )
    )
    return {name: tuple(pair) for name, pair in zip(VALUE_FEATURES, stats.first())}


def cluster_customers(
    target: Warehouse, customers: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign each customer a ``cluster``; store centroids and scaling for scoring new customers."""
    if customers.isEmpty():
        return customers.withColumn("cluster", lit(0))
    scaling_stats = _compute_scaling_stats(customers)
    scaled_features = [
        (F.expr(VALUE_FEATURES[name]) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in scaling_stats.items()
    ]
    training_data = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(k=num_clusters, seed=SEED, maxIter=MAX_ITERATIONS, tol=0.01)
    model = kmeans.setPredictionCol("cluster").fit(training_data)
    report_convergence("customer clusters", model.summary.numIter)
    centroids = [
        (cluster, name, float(coordinate), *scaling_stats[name])
        for cluster, centroid in enumerate(model.clusterCenters())
        for name, coordinate in zip(scaling_stats, centroid)
    ]
    schema = "cluster int, feature string, centre double, mean double, deviation double"
    target.replace(
        CLUSTER_CENTRES, create_metrics_df(target.spark, centroids, schema).coalesce(1)
    )
    report("customer clusters", squared_distance=model.summary.trainingCost)
    return model.transform(training_data).drop("features")


def customer_value_clusters(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Group customers into five RFM clusters for comparison with their declared segments."""
    customers = compute_customer_rfm(Star.from_folder(spark, data_dir))
    return cluster_customers(target or Warehouse.scratch(spark), customers)
