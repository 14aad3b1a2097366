"""DuckDB reference SQL for assigning customers to saved segments. Model-fitting queries have no reference SQL."""

from riskloom.plans.shared_sql import CUSTOMER_ACTIVITY, prepared, production

ASSIGN_SAVED_SEGMENTS = f"""
WITH rfm AS {CUSTOMER_ACTIVITY},
nearest AS (
    SELECT customer_id, cluster, sqrt(sum(pow(z - centroid[term_no], 2))) AS distance
    FROM {prepared("rfm", "customer_id", production("segments"))} JOIN (
        SELECT model_id, unnest(centroids) AS centroid, (generate_subscripts(centroids, 1) - 1)::INT AS cluster
        FROM saved_models
    ) USING (model_id)
    GROUP BY customer_id, cluster
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, cluster) = 1
)
SELECT *, coalesce(cluster = (
    SELECT cluster FROM nearest JOIN rfm USING (customer_id) WHERE recency IS NOT NULL
    GROUP BY cluster ORDER BY avg(recency) DESC, cluster LIMIT 1
), false)::INT AS risk_label
FROM nearest
"""
