"""Product recommendations based on the purchases of similar customers.

Customers are assigned to a fixed number of clusters by fitting a mixture of multinomials: each cluster
has its own product distribution, and each customer is reassigned to their maximum-likelihood cluster.
There are no pairwise customer or product comparisons, so the cost is linear in the number of purchases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import SortedGroups, count_before
from tillstream.schemas import INT, LONG, build_schema
from tillstream.tables import TableSpec
from tillstream.workspace import MeasuredFrame, materialize, materialize_to_parquet

RECOMMENDATIONS = TableSpec(
    "product_recommendations",
    build_schema({"customer_id": LONG, "place": INT, "product_id": LONG}),
    key=("customer_id", "place"),
)

# Smoothing prior: each cluster gets this many pseudo-purchases, distributed by overall product popularity.
_PRIOR_PURCHASES = 200

# Fixed-point scale for summing log-likelihoods as integers.
_LOG_SCALE = 1_000_000

# Maximum ranks exploded from one row, to limit skew from customers with long purchase histories.
_PAGE_SIZE = 1024


def recommend_products(
    payments: DataFrame, top_k: int = 10, num_clusters: int = 32, iterations: int = 3
) -> DataFrame:
    """Return the ``top_k`` highest-ranked unpurchased products for each customer in ``payments``."""
    purchases = materialize(payments.select("customer_id", "product_id").distinct())
    clusters = _CustomerClusters.fit(
        purchases, _initialize_clusters(purchases.frame, num_clusters), num_clusters
    )
    for _ in range(iterations):
        clusters = _CustomerClusters.fit(
            purchases, clusters.likeliest_members(), num_clusters
        )
    return _top_unpurchased_products(clusters, top_k)


def _initialize_clusters(purchases: DataFrame, num_clusters: int) -> DataFrame:
    """Seed one cluster per best seller, plus a final cluster for customers who bought none of them."""
    best_sellers = (
        purchases.groupBy("product_id")
        .count()
        .orderBy(F.desc("count"), "product_id")
        .head(num_clusters - 1)
    )
    seeds = F.array(*(F.lit(row.product_id) for row in best_sellers)).cast(
        "array<bigint>"
    )
    best_seed = F.min(F.nullifzero(F.array_position(seeds, F.col("product_id"))))
    cluster_id = (F.coalesce(best_seed, F.lit(num_clusters)) - 1).cast("int")
    return purchases.groupBy("customer_id").agg(
        cluster_id.alias("taste"), F.count("*").alias("owned")
    )


@dataclass(frozen=True)
class _CustomerClusters:
    """Customer cluster assignments and per-cluster purchase counts.

    ``members`` holds each customer's cluster id (``taste``) and distinct product count (``owned``).
    ``products`` holds each product's buyer count, in total (``buyers``) and as a per-cluster array (``by_taste``).
    """

    purchases: MeasuredFrame
    members: MeasuredFrame
    products: MeasuredFrame
    purchases_by_taste: list[int]

    @classmethod
    def fit(
        cls, purchases: MeasuredFrame, assignments: DataFrame, num_clusters: int
    ) -> _CustomerClusters:
        members = materialize_to_parquet(assignments, most_owned=F.max("owned"))
        buyers_by_cluster = F.array(
            *(F.expr(f"count_if(taste = {cluster})") for cluster in range(num_clusters))
        )
        products = materialize(
            lookup_join(
                purchases.frame, members, ["customer_id"], keys_from=purchases.frame
            )
            .groupBy("product_id")
            .agg(F.count("*").alias("buyers"), buyers_by_cluster.alias("by_taste")),
            totals=F.array(
                *(
                    F.expr(f"coalesce(sum(by_taste[{cluster}]), 0)")
                    for cluster in range(num_clusters)
                )
            ),
        )
        return cls(purchases, members, products, products.figures["totals"])

    @property
    def _prior(self) -> Column:
        """A product's pseudo-count in every cluster, proportional to its overall popularity."""
        return F.col("buyers") * (_PRIOR_PURCHASES / max(self.purchases.rows, 1))

    def likeliest_members(self) -> DataFrame:
        """Assign each customer to the most likely cluster, excluding their own purchases from the cluster counts."""
        purchases = self.purchases.frame
        assigned = lookup_join(
            purchases, self.members, ["customer_id"], keys_from=purchases
        )
        enriched = lookup_join(
            assigned, self.products, ["product_id"], keys_from=purchases
        ).withColumn("prior", self._prior)

        # P(product | cluster) is the product's count in the cluster divided by the cluster's total purchases.
        num_clusters = len(self.purchases_by_taste)
        customer_cols = ["customer_id", "taste", "owned"]
        log_counts = [
            F.expr(
                f"sum(bigint(ln(by_taste[{cluster}] - int(taste = {cluster}) + prior) * {_LOG_SCALE}))"
            )
            for cluster in range(num_clusters)
        ]
        summed = enriched.groupBy(*customer_cols).agg(
            F.array(*log_counts).alias("log_counts")
        )
        candidates = summed.select(
            *customer_cols, F.posexplode("log_counts").alias("option", "log_count")
        )

        size = F.lit(self.purchases_by_taste)[F.col("option")] - F.expr(
            "IF(option = taste, owned, 0)"
        )
        log_likelihood = F.col("log_count") - F.col("owned") * (
            F.log(size + _PRIOR_PURCHASES) * _LOG_SCALE
        ).cast("long")
        best_cluster = F.max_by(
            "option", log_likelihood * num_clusters + F.col("option")
        ).alias("likeliest")
        # Reusing the same grouping columns avoids a second shuffle.
        return (
            candidates.groupBy(*customer_cols)
            .agg(best_cluster)
            .selectExpr("customer_id", "likeliest AS taste", "owned")
        )

    def ranking(self) -> DataFrame:
        """Rank products within each cluster, returning the zero-based rank as ``ahead``."""
        counts = self.products.frame.select(
            "*", F.posexplode("by_taste").alias("taste", "in_group")
        )
        scores = counts.select(
            "taste",
            "product_id",
            (-F.col("in_group") - self._prior).alias("descending"),
        )
        ranked = SortedGroups.of(scores, ["taste"], ["descending", "product_id"]).scan(
            ahead=count_before()
        )
        return ranked.rows.drop("descending")


def _top_unpurchased_products(clusters: _CustomerClusters, top_k: int) -> DataFrame:
    """Return each customer's top unpurchased products. With n purchases, only the top n + ``top_k`` can qualify."""
    within_max_rank = (
        F.col("ahead") < (clusters.members.figures["most_owned"] or 0) + top_k
    )
    ranking = materialize(clusters.ranking().where(within_max_rank))

    max_rank = f"owned + {top_k - 1}"
    pages = clusters.members.frame.selectExpr(
        "*", f"explode(sequence(0L, {max_rank}, {_PAGE_SIZE})) AS page"
    ).hint("rebalance")
    ranks = pages.selectExpr(
        "*",
        f"explode(sequence(page, least(page + {_PAGE_SIZE - 1}, {max_rank}))) AS ahead",
    )
    candidates = lookup_join(ranks, ranking, ["taste", "ahead"])

    unpurchased = candidates.join(
        clusters.purchases.frame, ["customer_id", "product_id"], "left_anti"
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("ahead"))
    return unpurchased.select("customer_id", rank.alias("place"), "product_id").where(
        F.col("place") <= top_k
    )
