"""Column names and table schemas.

A *user* is a ``user_id``, an *item* is a ``parent_asin`` and a *pair* is a user-item combination. Ids are opaque
strings matched exactly. Tables holding both users and items are keyed by ``side`` ('user' or 'item') and ``id``.
"""

USER = "user_id"
ITEM = "parent_asin"

PAIR = [USER, ITEM]
RATING_COLUMNS = [USER, ITEM, "rating", "timestamp"]

SIDES = {"user": USER, "item": ITEM}
PARTNER_COLUMNS = {"user": ITEM, "item": USER}
SIDE_ID = ["side", "id"]

# SIDE_ID reordered for use as a stored table's key, since tables are bucketed by their first key column.
ID_SIDE = ["id", "side"]

# Columns named ``timestamp`` hold epoch milliseconds; ``timestamp_ntz`` columns hold UTC wall-clock time.
RATINGS_SCHEMA = "user_id string, parent_asin string, rating double, timestamp bigint"
FEED_SCHEMA = f"arrived_at timestamp_ntz, {RATINGS_SCHEMA}"
PRODUCTS_SCHEMA = "parent_asin string, title string"
LINES_SCHEMA = "file_name string, line string"
REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp_ntz, user_id string, candidates array<string>"
