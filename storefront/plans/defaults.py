"""Default parameters of the named queries.

Days fall inside the span the shop tables cover (2024-03-01 to 2024-03-14 UTC).
"""

DAY = "2024-03-05"
CUTOFF = "2024-03-05 12:00:00"
BACKFILL_FIRST_DAY = "2024-03-03"
BACKFILL_LAST_DAY = "2024-03-04"
RETURN_CUTOFF = "2024-03-12 00:00:00"
RANGE_FIRST_DAY = "2024-03-04"
RANGE_LAST_DAY = "2024-03-10"
AS_OF = "2024-03-15"
DATABASE = "shop"
METRIC = "dau"

SEARCH_FIELD = "sex"
SEARCH_VALUE = "male"
SEARCH_QUERY = "chess, 编程 Piano"
FACET_FIELD = "age"
FACET_SIZE = 10
METRIC_FIELD = "age"
PAGE_OFFSET = 0
PAGE_SIZE = 2

SALE_KEYWORD = "red notebook"
SALE_OFFSET = 0
SALE_PAGE_SIZE = 20

RECOMMENDATIONS = 10
