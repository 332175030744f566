"""DuckDB reference queries for the image jobs."""

from datalathe.plans.images.jobs import CLASS_NAMES

_VALIDATED_IMAGES = """
SELECT *, CASE WHEN height = 32 AND width = 32 AND channels = 3 THEN 'colour'
               WHEN height = 28 AND width = 28 AND channels = 1 THEN 'grey' END AS kind,
       CASE WHEN kind IS NULL THEN 'bad_shape'
            WHEN len(pixels) IS DISTINCT FROM height * width * channels THEN 'bad_length'
            WHEN list_count(pixels) < len(pixels) OR list_min(pixels) < 0 OR list_max(pixels) > 255 THEN 'bad_pixel'
            ELSE 'valid' END AS status
FROM image_samples
"""

INGEST = f"""
SELECT image_id, subset, kind, status, label,
       CASE WHEN kind = 'colour' AND label BETWEEN 0 AND 9 THEN {list(CLASS_NAMES)}[label + 1] END AS class_name,
       CASE WHEN status = 'valid' THEN [(p / 255)::FLOAT FOR p IN pixels] END AS scaled
FROM ({_VALIDATED_IMAGES})
"""

TENSOR_SLICES = f"""
SELECT image_id, [flat[28 * r + 1:28 * r + 28] FOR r IN range(28)] AS matrix, flat[393:420] AS middle_row,
       [flat[28 * r + 15] FOR r IN range(28)] AS middle_column,
       [flat[28 * r + 15:28 * r + 28] FOR r IN range(14, 28)] AS corner, [p FOR p IN flat IF p > 127] AS bright,
       sqrt(list_sum([p * p FOR p IN flat])) AS frobenius
FROM (SELECT image_id, pixels::INT[] AS flat FROM ({_VALIDATED_IMAGES}) WHERE kind = 'grey' AND status = 'valid')
"""

_COLOUR_IMAGES = f"""
SELECT image_id, label, [p::DOUBLE / 255 FOR p IN pixels] AS x
FROM ({_VALIDATED_IMAGES}) WHERE kind = 'colour' AND status = 'valid'
"""

CLASS_SIMILARITY = f"""
WITH images AS (FROM ({_COLOUR_IMAGES}) WHERE label BETWEEN 0 AND 9),
pixels AS (SELECT label, place, avg(value) AS value
           FROM (SELECT label, unnest(x) AS value, unnest(range(3072)) AS place FROM images) GROUP BY ALL),
means AS (SELECT label, list(value ORDER BY place) AS m FROM pixels GROUP BY label)
SELECT image_id, label, sqrt(list_dot_product(x, x)) AS norm, list_dot_product(x, m) AS dot,
       dot / nullif(norm * sqrt(list_dot_product(m, m)), 0) AS cosine, list_distance(x, m) AS distance
FROM images JOIN means USING (label)
"""


def _dense_layer_sql(input_sql: str, layer: int, lower_bound: str) -> str:
    return f"""
    SELECT image_id, list(greatest({lower_bound}, bias + list_dot_product(x, weights)) ORDER BY unit) AS x
    FROM ({input_sql}), network_weights WHERE layer = {layer} GROUP BY image_id
    """


NETWORK_SCORING = f"""
SELECT image_id, (list_position(x, list_max(x)) - 1)::INT AS predicted, 1 / list_sum(odds) AS confidence,
       [o / list_sum(odds) FOR o IN odds] AS probs
FROM (SELECT *, [exp(s - list_max(x)) FOR s IN x] AS odds
      FROM ({_dense_layer_sql(_dense_layer_sql(_dense_layer_sql(_COLOUR_IMAGES, 1, "0"), 2, "0"), 3, "NULL")}))
"""
