"""DataFrame-to-DataFrame transformations. Input and output paths are handled by the jobs in ``plans`` and ``streaming``.

The operators share four common schemas:

- *interactions*: review_id, user_id, business_id, rating, centered_rating, review_date
- *history*: one row per user_id and business_id, with ``reviews`` and ``positives`` counts
- *raw features*: key columns and ``raw``, an array of values in the model's feature order
- *vectors*: key columns and ``vector``, either a tower's inputs or its output embedding
"""
