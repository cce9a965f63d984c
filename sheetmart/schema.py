"""Column names, fill values and schemas of the tables that the library reads and publishes."""

UNKNOWN = "Unknown"
NO_PROFILE_ID = -1

PRICE = "price_pkr"
DURATION = "session_duration_min"
ACTUAL_PRICE = "actual_price"
PREDICTED_PRICE = "predicted_price"

# Revenue rows missing any key column are dropped; the two ids are cast to 64-bit integers.
KEY_COLUMNS = ("transaction_id", "user_id", "date")
ID_COLUMNS = ("transaction_id", "user_id")

# Missing values are imputed with 0 for measures and UNKNOWN for categorical columns.
MEASURES = (PRICE, DURATION)
REVENUE_CATEGORIES = ("product_category", "revenue_model", "payment_status")
USER_ATTRIBUTES = (
    "age_group",
    "gender",
    "region",
    "educational_board",
    "primary_subject",
)
PROFILE_CATEGORIES = (*USER_ATTRIBUTES, "feature_usage")
CATEGORIES = (*REVENUE_CATEGORIES, *PROFILE_CATEGORIES)

REVENUE_COLUMNS = (*KEY_COLUMNS, PRICE, *REVENUE_CATEGORIES)
PROFILE_COLUMNS = ("user_id", *PROFILE_CATEGORIES, DURATION)
MASTER_COLUMNS = (*REVENUE_COLUMNS, *PROFILE_CATEGORIES, DURATION)
OPTIONAL_COLUMNS = ("payment_status", "feature_usage")

# Composite key that uniquely identifies a master row and defines the source order.
SOURCE_ORDER_COLUMNS = ("revenue_row_id", "profile_row_id")

FACT_COLUMNS = (
    "date",
    "transaction_id",
    PRICE,
    DURATION,
    "user_id",
    "product_category",
)
USER_COLUMNS = ("user_id", *USER_ATTRIBUTES)
PRODUCT_COLUMNS = ("product_category", "revenue_model")
STAR_TABLES = {
    "fact": FACT_COLUMNS,
    "dim_user": USER_COLUMNS,
    "dim_product": PRODUCT_COLUMNS,
}

SEED = 42
