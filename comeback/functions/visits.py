"""Keys, predicates and derived fields for sessions. Nulls are meaningful and not filled up front."""

VISITOR_ID = "fullvisitorid"
VISIT_KEY = [VISITOR_ID, "visitid"]
HIT_KEY = [*VISIT_KEY, "hitnumber"]
PRODUCT_KEY = ["v2productname", "v2productcategory"]
LABEL = "will_buy_on_return_visit"

HAS_VISITOR = "fullvisitorid IS NOT NULL"
HAS_VISIT_KEY = "(fullvisitorid IS NOT NULL AND visitid IS NOT NULL)"
HAS_VISITOR_AND_TIME = "(fullvisitorid IS NOT NULL AND visitstarttime IS NOT NULL)"

# A session with newvisits = 0 is neither a first visit nor a return visit.
FIRST_VISIT = "totals.newvisits = 1"
RETURN_VISIT = "totals.newvisits IS NULL"

# Conversion rates include any non-null transaction count, even 0. Labels require at least one.
CONVERTED = "totals.transactions IS NOT NULL"
PURCHASE = "totals.transactions > 0"
RETURN_PURCHASE = f"({PURCHASE} AND {RETURN_VISIT})"

BOUNCES = "coalesce(totals.bounces, 0)"
TIME_ON_SITE = "coalesce(totals.timeonsite, 0)"
COUNTRY = "coalesce(geonetwork.country, '')"

# Count hits using a single nested field, because `size(hits)` would read every product field.
ACTIONS = "hits.ecommerceaction.action_type"
HIT_COUNT = f"coalesce(array_size({ACTIONS}), 0L)"
HAS_HITS = f"{HIT_COUNT} > 0"

# `flatten` returns null if any inner array is null, so drop null arrays first.
PRODUCT_ENTRIES = "flatten(array_compact(hits.product))"

# Total revenue across all product entries, ignoring nulls. Null if no entry has a value.
REVENUE_MICROS = """aggregate(
    hits.product,
    CAST(NULL AS BIGINT),
    (total, entries) -> coalesce(
        aggregate(entries.localproductrevenue, total, (a, b) -> coalesce(a + b, a, b)), total
    )
)"""


def parse_action_code(action_type: str) -> str:
    """Parse an action type as an integer, returning null unless it is one to nine ASCII digits."""
    return rf"IF({action_type} RLIKE r'^[0-9]{{1,9}}\z', CAST({action_type} AS BIGINT), NULL)"


# Furthest checkout step reached, not necessarily on the last hit. 6 is a completed purchase.
CHECKOUT_PROGRESS = (
    f"array_max(transform({ACTIONS}, action -> {parse_action_code('action')}))"
)
